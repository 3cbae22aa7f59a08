-- with: counter_rates
SELECT instance, method, path, status, tick, rate FROM counter_rates WHERE metric = 'http_requests_total'

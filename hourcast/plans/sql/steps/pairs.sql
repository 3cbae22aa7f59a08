-- with: flatten_predictions
SELECT * REPLACE (y::DOUBLE AS y, yhat::DOUBLE AS yhat), y::DOUBLE - yhat::DOUBLE AS e
FROM flatten_predictions
WHERE y IS NOT NULL AND yhat IS NOT NULL

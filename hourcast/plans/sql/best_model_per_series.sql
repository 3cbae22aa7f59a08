-- with: score_forecasts
SELECT unique_id, len(ranked) AS n_models, ranked[1].model AS best_model, ranked[1].mae AS best_mae,
       ranked[2].model AS second_model, ranked[2].mae AS second_mae
FROM (SELECT unique_id, list({mae: mae, model: model} ORDER BY mae, model) AS ranked
      FROM score_forecasts WHERE n_pairs > 0 GROUP BY unique_id)

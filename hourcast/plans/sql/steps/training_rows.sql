-- with: series_hours, borders
SELECT * FROM series_hours WHERE NOT filled AND ds <= (SELECT val_cut FROM borders)

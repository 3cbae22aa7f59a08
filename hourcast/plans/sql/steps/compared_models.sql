SELECT * FROM (VALUES (1, 'tft'), (2, 'nbeats'), (3, 'timexer'), (4, 'xlstmtime')) AS models(position, model)

-- Stored scores of the newest prediction date of the whole table.
SELECT * FROM predictions WHERE prediction_date = (SELECT max(prediction_date) FROM predictions)

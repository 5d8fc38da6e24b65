-- The company dimension as stored.
SELECT * FROM company

-- The bars that have a return.
SELECT * FROM bar_moves WHERE move IS NOT NULL

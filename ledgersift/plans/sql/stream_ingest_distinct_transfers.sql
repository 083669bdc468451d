-- Every distinct transfer, whichever deliveries brought it.
SELECT DISTINCT * EXCLUDE (load_day) FROM transfers

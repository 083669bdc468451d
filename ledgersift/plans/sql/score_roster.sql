-- The full results of scoring the roster.
SELECT acct, note, probability, label FROM roster_predictions

-- The model input of each requested account.
SELECT * FROM roster_inputs PIVOT (
    first(value) FOR feature IN (
        'txn_count', 'total_amt', 'avg_amt', 'max_amt', 'min_amt', 'std_amt', 'first_txn', 'last_txn',
        'active_days', 'txn_per_day', 'night_txn_ratio', 'self_txn_ratio', 'max_to_avg', 'amount_cv',
        'channel_nunique', 'is_channel_unk', 'is_toacct_unk'
    )
)

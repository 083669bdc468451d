-- The features of each account within each part of the legs. The including file supplies parted_legs.
SELECT
    part,
    acct_id,
    count(*) AS txn_count,
    sum(amount) AS total_amt,
    avg(amount) AS avg_amt,
    max(amount) AS max_amt,
    min(amount) AS min_amt,
    coalesce(stddev_samp(amount), 0) AS std_amt,
    min(txn_ts) AS first_txn,
    max(txn_ts) AS last_txn,
    coalesce((epoch_us(last_txn) - epoch_us(first_txn)) // 86400000000 + 1, 0) AS active_days,
    coalesce(txn_count / nullif(active_days, 0), 0) AS txn_per_day,
    avg(is_night) AS night_txn_ratio,
    avg(is_self) AS self_txn_ratio,
    coalesce(max_amt / nullif(avg_amt + 0.00001, 0), 0) AS max_to_avg,
    coalesce(std_amt / nullif(avg_amt + 0.00001, 0), 0) AS amount_cv,
    count(DISTINCT channel_type) AS channel_nunique,
    avg(is_channel_unk) AS is_channel_unk,
    avg(is_toacct_unk) AS is_toacct_unk
FROM parted_legs
GROUP BY part, acct_id

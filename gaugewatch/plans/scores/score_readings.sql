SELECT arrival_no, producer_id, channel, reading_value, n_prior, mean_prior, stddev_prior, score, is_outlier
FROM ({{scored_archive}})

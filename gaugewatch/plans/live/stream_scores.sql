SELECT arrival_no, producer_id, channel, n_prior, score, is_outlier FROM ({{scored_archive}})

WITH d AS (SELECT DISTINCT ON (change_id) * FROM stake_changes)
SELECT change_id, site, owner, owned, action, effective_at, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(effective_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM d WHERE epoch_us(received_at) - epoch_us(effective_at) > 30 * 86400 * 1000000::BIGINT

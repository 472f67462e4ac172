SELECT * REPLACE (
    make_timestamp(epoch_us(stream_start)) AS stream_start,
    make_timestamp(epoch_us(stream_end)) AS stream_end
)
FROM alert_history

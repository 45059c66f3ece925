WITH arrivals AS (SELECT received_at, $line_columns FROM order_feed),
firsts AS (
    SELECT * EXCLUDE (received_at), min(received_at)::DATE AS first_day FROM arrivals GROUP BY ALL
),
days AS (SELECT *, received_at::DATE AS received_on FROM order_feed)
SELECT
    received_on,
    count(*) AS messages,
    count(*) - count(sent_at) AS undated,
    count(*) FILTER (sent_at > received_at) AS clock_ahead,
    count(*) FILTER (received_at > sent_at + INTERVAL 1 HOUR) AS over_an_hour,
    count(*) FILTER (received_at > sent_at + INTERVAL 24 HOUR) AS over_a_day,
    count(*) - (SELECT count(*) FROM firsts WHERE first_day = received_on) AS repeats,
    max(epoch_us(received_at) - epoch_us(sent_at)) / 3.6e9 AS longest_delay_hours
FROM days
GROUP BY received_on

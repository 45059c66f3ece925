messages AS (
    SELECT sent_at, received_at, $line_columns FROM order_feed WHERE sales > 0 AND quantity >= 1
),
feed_kept AS (SELECT DISTINCT * EXCLUDE (sent_at, received_at) FROM messages),
feed_lines AS (SELECT $enriched FROM feed_kept)

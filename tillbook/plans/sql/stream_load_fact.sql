WITH $feed
SELECT $as_doubles FROM feed_lines

SELECT *
FROM credit_feed
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at DESC NULLS LAST, feed_no DESC) = 1

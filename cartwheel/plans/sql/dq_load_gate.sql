-- Rows and rows without a user.
SELECT count(*) AS total_records, count(*) FILTER (WHERE user_id IS NULL) AS null_user_ids FROM storefront_events

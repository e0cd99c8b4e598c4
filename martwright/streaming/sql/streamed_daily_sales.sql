-- However the stream is cut into batches, it ends in the mart of a full build.
SELECT * FROM daily_sales_after_feed

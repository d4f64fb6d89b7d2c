-- The UTC days on which the model was asked for prices.
SELECT DISTINCT CAST(make_timestamp(epoch_us(replied_at)) AS DATE) AS run_date
FROM model_replies
WHERE task = 'prices'

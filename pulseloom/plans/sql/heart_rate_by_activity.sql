-- uses: vitals_dedupe_stream, bayes_predict
SELECT r.user_id, if(r.time_stamp - a.time_stamp <= 10000, a.activity, 'UNKNOWN') AS activity,
    count(*) AS readings, avg(measure) AS mean_rate, min(measure)::INTEGER AS min_rate,
    max(measure)::INTEGER AS max_rate
FROM (FROM vitals_dedupe_stream WHERE event_type = 'heartrate' AND quality = 1) r
ASOF LEFT JOIN bayes_predict a ON a.user_id = r.user_id AND a.time_stamp <= r.time_stamp
GROUP BY ALL

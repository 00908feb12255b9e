WITH RECURSIVE episodes AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY start_ms, sensor_source) AS id, sensor_source, start_ms, end_ms,
           regexp_extract(sensor_source, '(?s)^(.*)-rack-(\d{1,9})$', 1) AS site,
           TRY_CAST(regexp_extract(sensor_source, '-rack-(\d{1,9})$', 1) AS BIGINT) AS rack
    FROM {{anomaly_episodes}}
    WHERE sensor_type = 'temperature'
), links AS MATERIALIZED (
    SELECT one.id, other.id AS linked
    FROM episodes AS one JOIN episodes AS other USING (site)
    WHERE abs(one.rack - other.rack) <= 1
      AND one.start_ms <= other.end_ms + 1800000 AND other.start_ms <= one.end_ms + 1800000
), reached (member, id) AS (
    SELECT id, id FROM episodes
    UNION
    SELECT member, linked FROM reached JOIN links USING (id)
), origins AS (
    SELECT member AS id, min(reached.id) AS origin_id FROM reached GROUP BY member
)
SELECT episode.sensor_source, episode.start_ms, episode.end_ms,
       origin.sensor_source AS origin_source, origin.start_ms AS origin_start_ms,
       count(*) OVER incident AS episode_count,
       count(DISTINCT episode.sensor_source) OVER incident AS source_count
FROM episodes AS episode JOIN origins USING (id) JOIN episodes AS origin ON origin.id = origin_id
WINDOW incident AS (PARTITION BY origin_id)

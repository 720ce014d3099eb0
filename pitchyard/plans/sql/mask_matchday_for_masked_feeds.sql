-- Season matchday per run and source, blanked for the cup feed.
SELECT DISTINCT timezone('UTC', run_ts) AS run_ts,
       regexp_replace(split_part(object_path, '/', -1), '\.json$', '') AS source_name,
       m.season.id AS season_id,
       CASE WHEN regexp_replace(split_part(object_path, '/', -1), '\.json$', '') IN ('CL_matches') THEN NULL
            ELSE m.season.currentMatchday END AS current_matchday
FROM (SELECT *, unnest(matches) AS m FROM match_envelopes)

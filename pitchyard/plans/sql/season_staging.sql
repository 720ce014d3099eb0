-- Per run, distinct seasons with feed totals, cup matchday masked, progress derived.
SELECT DISTINCT timezone('UTC', run_ts) AS run_ts,
       m.season.id AS season_id,
       m.competition.id AS competition_id,
       CASE WHEN ltrim(m.season.winner) LIKE '{%' THEN json_extract_string(m.season.winner, '$.name')
            ELSE m.season.winner END AS winner_name,
       m.season.startDate AS start_date,
       m.season.endDate AS end_date,
       CASE WHEN regexp_replace(split_part(object_path, '/', -1), '\.json$', '') = 'CL_matches' THEN NULL
            ELSE m.season.currentMatchday END AS current_matchday,
       resultSet.played AS matches_played,
       resultSet.count - resultSet.played AS matches_remaining,
       resultSet.count AS matches_total,
       CASE WHEN resultSet.count - resultSet.played = 0 THEN 'FINISHED' ELSE 'ONGOING' END AS status
FROM (SELECT *, unnest(matches) AS m FROM match_envelopes)

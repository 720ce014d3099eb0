-- Matchday kept for leagues, stage and group kept for other types, all kept for NULL type.
SELECT DISTINCT timezone('UTC', run_ts) AS run_ts,
       m.id AS match_id,
       competition.type AS competition_type,
       CASE WHEN competition.type <> 'LEAGUE' THEN NULL ELSE m.matchday END AS season_matchday,
       CASE WHEN competition.type = 'LEAGUE' THEN NULL ELSE m.stage END AS competition_stage,
       CASE WHEN competition.type = 'LEAGUE' THEN NULL ELSE m."group" END AS competition_group
FROM (SELECT *, unnest(matches) AS m FROM match_envelopes)

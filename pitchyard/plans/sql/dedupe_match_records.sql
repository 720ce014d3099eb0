-- Distinct match records per run and source.
SELECT DISTINCT
       timezone('UTC', e.run_ts) AS run_ts,
       regexp_replace(split_part(e.object_path, '/', -1), '\.json$', '') AS source_name,
       m.id AS match_id,
       timezone('UTC', m.utcDate) AS utc_timestamp,
       m.status, m.matchday, m.stage, m."group" AS match_group,
       m.area.id AS area_id,
       e.competition.id AS competition_id,
       m.season.id AS season_id,
       m.homeTeam.id AS home_team_id,
       m.awayTeam.id AS away_team_id,
       m.score.halfTime.home AS half_time_home_goals,
       m.score.halfTime.away AS half_time_away_goals,
       m.score.fullTime.home AS full_time_home_goals,
       m.score.fullTime.away AS full_time_away_goals,
       m.score.winner AS winner,
       m.score.duration AS duration
FROM (SELECT *, unnest(matches) AS m FROM match_envelopes) e

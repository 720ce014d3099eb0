-- League tables of every season after each matchday, each row summed from scratch.
WITH records AS (
  SELECT run_ts, landed_at, envelope_id, competition.type AS type,
         unnest(matches) AS x, generate_subscripts(matches, 1) AS place
  FROM match_envelopes
), latest AS (
  SELECT x.id AS match_id,
         arg_max(struct_pack(type := type, x := x), struct_pack(r := run_ts, l := landed_at, e := envelope_id, p := place)) AS s
  FROM records WHERE x.id IS NOT NULL GROUP BY x.id
), counting AS (
  SELECT s.x.season.id AS season_id, s.x.matchday AS matchday, s.x.homeTeam.id AS home, s.x.awayTeam.id AS away,
         s.x.score.fullTime.home AS home_goals, s.x.score.fullTime.away AS away_goals
  FROM latest
  WHERE s.type = 'LEAGUE' AND s.x.status IN ('FINISHED', 'AWARDED') AND s.x.season.id IS NOT NULL
    AND s.x.matchday IS NOT NULL AND s.x.score.fullTime.home IS NOT NULL AND s.x.score.fullTime.away IS NOT NULL
    AND s.x.homeTeam.id <> s.x.awayTeam.id
), sides AS (
  SELECT season_id, matchday, home AS team_id, home_goals AS scored, away_goals AS conceded FROM counting
  UNION ALL
  SELECT season_id, matchday, away, away_goals, home_goals FROM counting
), places AS (
  SELECT DISTINCT c.season_id, c.matchday, s.team_id FROM counting c JOIN sides s ON s.season_id = c.season_id
), sums AS (
  SELECT p.season_id, p.matchday, p.team_id, count(s.team_id) AS played,
         count(*) FILTER (s.scored > s.conceded) AS won,
         count(*) FILTER (s.scored = s.conceded) AS drawn,
         count(*) FILTER (s.scored < s.conceded) AS lost,
         CAST(coalesce(sum(s.scored), 0) AS BIGINT) AS goals_for,
         CAST(coalesce(sum(s.conceded), 0) AS BIGINT) AS goals_against
  FROM places p
  LEFT JOIN sides s ON s.season_id = p.season_id AND s.team_id = p.team_id AND s.matchday <= p.matchday
  GROUP BY p.season_id, p.matchday, p.team_id
), scored AS (
  SELECT *, 3 * won + drawn AS points, goals_for - goals_against AS difference FROM sums
)
SELECT a.season_id, a.matchday, a.team_id, a.played, a.won, a.drawn, a.lost, a.goals_for, a.goals_against, a.points,
       1 + count(*) FILTER (
         b.points > a.points
         OR (b.points = a.points AND b.difference > a.difference)
         OR (b.points = a.points AND b.difference = a.difference AND b.goals_for > a.goals_for)
       ) AS position
FROM scored a JOIN scored b ON b.season_id = a.season_id AND b.matchday = a.matchday
GROUP BY ALL

"""DuckDB reference SQL fragments shared by several jobs' reference queries.

Each fragment is a list of common table expressions; a job's reference query
is ``WITH RECURSIVE <fragments> SELECT ...``.  They state what each job
returns in the plainest SQL (EXISTS for required patterns, one LEFT JOIN per
optional value set) rather than following the Spark plans, so they serve as
independent checks.
"""

from __future__ import annotations


def year_sql(x: str) -> str:
    """DuckDB expression for the signed year of an ISO date string, or NULL."""
    pattern = "'^([+-]?[0-9]{4,})-[0-9]{2}-[0-9]{2}T'"
    return (
        f"(CASE WHEN regexp_matches({x}, {pattern}) "
        f"THEN TRY_CAST(regexp_extract({x}, {pattern}, 1) AS INTEGER) END)"
    )


def age_sql(birth: str, death: str, as_of_year: int = 2026) -> str:
    return (
        f"(CASE WHEN {death} IS NOT NULL THEN {year_sql(death)} - {year_sql(birth)} "
        f"ELSE {as_of_year} - {year_sql(birth)} END)"
    )


# The graph, the subclass closure towards the artist class, and qualifying pairs.
GRAPH_CTES = """
g AS (SELECT DISTINCT s, p, o, lang FROM (SELECT s, p, o, lang FROM triples UNION ALL SELECT s, p, o, lang FROM ontology)),
edges AS (SELECT DISTINCT s, o FROM g WHERE p = 'P279'),
walk(class, steps) AS (
  SELECT 'Q483501', 0
  UNION
  SELECT e.s, w.steps + 1 FROM edges e JOIN walk w ON e.o = w.class
  WHERE w.steps < (SELECT count(*) FROM edges)),
closure AS (SELECT class, min(steps)::INTEGER AS steps FROM walk GROUP BY class),
pairs AS (
  SELECT DISTINCT i.s AS human, i.o AS id FROM g i
  WHERE i.p = 'P1902'
    AND EXISTS (SELECT 1 FROM g x WHERE x.s = i.s AND x.p = 'P31' AND x.o = 'Q5')
    AND EXISTS (SELECT 1 FROM g x WHERE x.s = i.s AND x.p = 'P27')
    AND EXISTS (SELECT 1 FROM g x JOIN closure c ON c.class = x.o WHERE x.s = i.s AND x.p = 'P106')),
humans AS (SELECT DISTINCT human FROM pairs),
en AS (SELECT DISTINCT s AS entity, o AS label FROM g WHERE p = 'rdfs:label' AND lang = 'en')
"""

_LABELLED = {"gender": "P21", "instrument": "P1303", "birthplace": "P19", "genre": "P136"}
_DIRECT = {"pseudonym": "P742", "birth": "P569", "death": "P570"}

# One CTE per optional value set of a person: v_<attribute>(human, v).
VALUE_SET_CTES = ",\n".join(
    ["v_knownAs AS (SELECT DISTINCT h.human, en.label AS v FROM humans h JOIN en ON en.entity = h.human)"]
    + [
        f"v_{a} AS (SELECT DISTINCT x.s AS human, en.label AS v FROM g x JOIN en ON en.entity = x.o WHERE x.p = '{p}')"
        for a, p in _LABELLED.items()
    ]
    + [f"v_{a} AS (SELECT DISTINCT s AS human, o AS v FROM g WHERE p = '{p}')" for a, p in _DIRECT.items()]
)

# The graph query's answer: one row per combination of one value per set.
FACTS_CTE = f"""
facts AS (
  SELECT p.human, p.id, k.v AS knownAs, {age_sql('b.v', 'd.v')} AS age, ge.v AS gender, gr.v AS genre,
         ins.v AS instrument, ps.v AS pseudonym, b.v AS birth, d.v AS death, bp.v AS birthplace
  FROM pairs p
  LEFT JOIN v_knownAs k ON k.human = p.human
  LEFT JOIN v_gender ge ON ge.human = p.human
  LEFT JOIN v_genre gr ON gr.human = p.human
  LEFT JOIN v_instrument ins ON ins.human = p.human
  LEFT JOIN v_pseudonym ps ON ps.human = p.human
  LEFT JOIN v_birth b ON b.human = p.human
  LEFT JOIN v_death d ON d.human = p.human
  LEFT JOIN v_birthplace bp ON bp.human = p.human)
"""

GRAPH_FACTS_CTES = GRAPH_CTES + ",\n" + VALUE_SET_CTES + ",\n" + FACTS_CTE

# Distinct id-topic records with the id each value carries (NULL when none).
ID_RECORDS_CTE = """
id_raw AS (SELECT "partition", "offset", min(timestamp) AS timestamp, min(value) AS value
           FROM id_messages GROUP BY "partition", "offset"),
id_trim AS (SELECT "partition", "offset", timestamp,
                   regexp_replace(decode(value), '^\\s+|\\s+$', '', 'g') AS v FROM id_raw),
id_records AS (
  SELECT "partition", "offset", timestamp,
         CASE WHEN w <> '' THEN w END AS id
  FROM (SELECT *, CASE WHEN length(v) >= 2 AND starts_with(v, '"') AND ends_with(v, '"')
                       THEN substr(v, 2, length(v) - 2) ELSE v END AS w FROM id_trim))
"""

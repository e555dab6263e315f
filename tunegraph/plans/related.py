"""Jobs on artists that are heard together: related artists and recommendations for playlists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunegraph.operators import related as rel
from tunegraph.plans.harvest import CREDITS_CTE, explode_playlist_credits

RELATED_CTE = CREDITS_CTE + """,
listed AS (SELECT DISTINCT playlist_id, artist_id FROM credits),
sizes AS (SELECT artist_id, count(*) AS n FROM listed GROUP BY ALL),
pairs AS (SELECT a.artist_id, b.artist_id AS related_id, count(*) AS shared
          FROM listed a JOIN listed b ON a.playlist_id = b.playlist_id AND a.artist_id <> b.artist_id GROUP BY ALL),
scored AS (SELECT p.*, shared / (a.n + b.n - shared)::DOUBLE AS similarity
           FROM pairs p JOIN sizes a ON a.artist_id = p.artist_id JOIN sizes b ON b.artist_id = related_id),
related AS (SELECT artist_id, row_number() OVER (PARTITION BY artist_id ORDER BY similarity DESC, shared DESC, related_id)::INTEGER AS rank,
                   related_id, shared, similarity FROM scored QUALIFY rank <= 10)
"""

RELATED_ARTISTS_SQL = "WITH " + RELATED_CTE + "SELECT * FROM related"

PLAYLIST_RECOMMENDATIONS_SQL = "WITH " + RELATED_CTE + """,
led AS (SELECT playlist_id, related_id AS artist_id, count(*) AS support, sum(shared)::BIGINT AS shared
        FROM listed JOIN related USING (artist_id) GROUP BY ALL)
SELECT playlist_id, row_number() OVER (PARTITION BY playlist_id ORDER BY support DESC, shared DESC, artist_id)::INTEGER AS rank, artist_id, support, shared
FROM led ANTI JOIN listed USING (playlist_id, artist_id) QUALIFY rank <= 10
"""


def related_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten artists most related to each credited artist by the playlists they share."""
    return rel.related_artists(explode_playlist_credits(spark, data_dir))


def playlist_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten artists that each playlist lacks although many of its own are closely related to them."""
    return rel.recommended_artists(explode_playlist_credits(spark, data_dir))

"""Reports on the existing seismic catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadstone.queries.common import standing_events
from loadstone.queries.common_sql import CATALOG_SQL, finite_or_null
from loadstone.reports import clusters, seismicity
from loadstone.tables import QUAKE_LOCATIONS, QUAKE_OBSERVATIONS, QUAKE_SOURCES

# Great-circle (haversine) distance between events `a` and `b` from the `placed` CTE.
_DISTANCE_KM_SQL = """2 * 6371 * asin(least(1, sqrt(pow(sin((a.phi - b.phi) / 2), 2)
    + cos(a.phi) * cos(b.phi) * pow(sin((a.theta - b.theta) / 2), 2))))"""


def daily_seismicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count and maximum magnitude per day, with a rolling 30-day count."""
    return seismicity.summarize_by_day(standing_events(spark, data_dir))


DAILY_SEISMICITY_SQL = f"""
WITH {CATALOG_SQL},
calendar AS (
    SELECT unnest(generate_series(min(time)::DATE, max(time)::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM catalog
)
SELECT day AS event_date, count(id) AS events,
    count(*) FILTER ({finite_or_null("mag")} >= 4.5) AS strong_events, max({finite_or_null("mag")}) AS max_mag,
    sum(count(id)) OVER (ORDER BY day ROWS 29 PRECEDING)::BIGINT AS events_30d
FROM calendar LEFT JOIN catalog ON time::DATE = day GROUP BY day
"""


def strongest_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three strongest earthquakes per region and year."""
    return seismicity.find_strongest_per_region(
        standing_events(spark, data_dir, QUAKE_LOCATIONS)
    )


STRONGEST_BY_REGION_SQL = f"""
WITH {CATALOG_SQL}
SELECT lower(trim(string_split(place, ',')[-1], ' ')) AS region, year(time)::INT AS event_year,
    row_number() OVER (PARTITION BY region, event_year ORDER BY mag DESC, time, id)::INT
        AS position,
    id, time, mag, place
FROM catalog WHERE type = 'earthquake' AND time IS NOT NULL AND isfinite(mag) AND region != ''
QUALIFY position <= 3
"""


def seismic_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count, maximum magnitude and mean depth per one-degree grid cell."""
    events_df = standing_events(spark, data_dir, QUAKE_LOCATIONS, QUAKE_OBSERVATIONS)
    return seismicity.summarize_by_grid_cell(events_df)


SEISMIC_GRID_SQL = f"""
WITH {CATALOG_SQL}
SELECT least(floor(latitude), 89)::INT AS cell_lat,
    if(longitude = 180, -180, floor(longitude))::INT AS cell_lon, count(*) AS events,
    max({finite_or_null("mag")}) AS max_mag,
    first(id ORDER BY mag DESC, id) FILTER (isfinite(mag)) AS strongest_id,
    avg({finite_or_null("depth")}) AS mean_depth
FROM catalog WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 GROUP BY 1, 2
"""


def magnitude_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the magnitude-frequency distribution of earthquakes for each magnitude scale."""
    return seismicity.summarize_by_magnitude(standing_events(spark, data_dir))


MAGNITUDE_FREQUENCY_SQL = f"""
WITH bins AS (
    SELECT coalesce(lower(trim(mag_type, ' ')), 'unknown') AS mag_scale,
        floor(mag::DOUBLE * 4) / 4 AS bin_start, count(*) AS events
    FROM quake_events WHERE type = 'earthquake' AND {finite_or_null("mag")} BETWEEN -2 AND 10 GROUP BY 1, 2
)
SELECT *, sum(events) OVER (PARTITION BY mag_scale ORDER BY bin_start DESC)::BIGINT AS at_or_above,
    at_or_above / sum(events) OVER (PARTITION BY mag_scale) AS share_at_or_above
FROM bins
"""


def network_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize review rate, station counts and location error per network and year."""
    events_df = standing_events(spark, data_dir, QUAKE_OBSERVATIONS, QUAKE_SOURCES)
    return seismicity.summarize_by_network(events_df)


NETWORK_QUALITY_SQL = f"""
WITH {CATALOG_SQL}
SELECT coalesce(net, 'unknown') AS net, year(time)::INT AS event_year, count(*) AS events,
    count(*) FILTER (status = 'reviewed') / count(*) AS reviewed_share,
    avg({finite_or_null("nst")}) AS mean_nst,
    median({finite_or_null("horizontal_error")}::DOUBLE) AS median_horizontal_error
FROM catalog WHERE time IS NOT NULL GROUP BY 1, 2
"""


def aftershock_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events within 100 km and a week after each event of magnitude 5.5 or more."""
    return clusters.count_aftershocks(standing_events(spark, data_dir, QUAKE_LOCATIONS))


AFTERSHOCK_COUNTS_SQL = f"""
WITH {CATALOG_SQL},
strong AS (SELECT * FROM placed WHERE {finite_or_null("mag")} >= 5.5),
pairs AS (
    SELECT a.id, b.time AS follower_time, b.mag AS follower_mag
    FROM strong a JOIN placed b ON b.time > a.time AND b.time <= a.time + INTERVAL 168 HOUR
    WHERE {_DISTANCE_KM_SQL} <= 100
)
SELECT id, time, mag, count(follower_time) AS followers,
    count(*) FILTER (follower_time <= time + INTERVAL 24 HOUR) AS first_day,
    max({finite_or_null("follower_mag")}) AS max_follower_mag
FROM strong LEFT JOIN pairs USING (id) GROUP BY id, time, mag
"""


def duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicates: event pairs from different networks within 16 seconds and 100 km."""
    events_df = standing_events(spark, data_dir, QUAKE_LOCATIONS, QUAKE_SOURCES)
    return clusters.find_duplicate_pairs(events_df)


DUPLICATE_REPORTS_SQL = f"""
WITH {CATALOG_SQL}
SELECT a.id AS id_a, b.id AS id_b, a.net AS net_a, b.net AS net_b,
    abs(epoch_us(a.time) - epoch_us(b.time)) / 1e6 AS seconds_apart, {_DISTANCE_KM_SQL} AS distance_km
FROM placed a JOIN placed b
    ON b.time BETWEEN a.time - INTERVAL 16 SECOND AND a.time + INTERVAL 16 SECOND
WHERE if(a.id < b.id AND a.net != b.net, distance_km <= 100, false)
"""


def aftershock_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each event to its main shock via earlier, stronger events within 50 km and 72 hours."""
    return clusters.trace_main_shocks(standing_events(spark, data_dir, QUAKE_LOCATIONS))


AFTERSHOCK_CHAINS_SQL = f"""
WITH RECURSIVE {CATALOG_SQL},
used AS (SELECT * FROM placed WHERE {finite_or_null("mag")} BETWEEN -2 AND 10),
parents AS (
    SELECT a.id, first(b.id ORDER BY b.time DESC, b.id) AS parent_id
    FROM used a JOIN used b ON b.time < a.time AND b.time >= a.time - INTERVAL 72 HOUR
    WHERE if(b.mag > a.mag, {_DISTANCE_KM_SQL} <= 50, false) GROUP BY a.id
),
chains AS (
    SELECT id, NULL::VARCHAR AS parent_id, id AS root_id, 0 AS generation
    FROM used ANTI JOIN parents USING (id)
    UNION ALL
    SELECT p.id, p.parent_id, root_id, generation + 1
    FROM parents p JOIN chains c ON c.id = p.parent_id
)
SELECT * FROM chains
"""


def event_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find swarms and sequences as connected components of events within 10 km and 24 hours."""
    return clusters.group_sequences(standing_events(spark, data_dir, QUAKE_LOCATIONS))


EVENT_SEQUENCES_SQL = f"""
WITH RECURSIVE {CATALOG_SQL},
links AS (
    SELECT a.id, b.id AS other
    FROM placed a JOIN placed b
        ON b.time BETWEEN a.time - INTERVAL 24 HOUR AND a.time + INTERVAL 24 HOUR
    WHERE {_DISTANCE_KM_SQL} <= 10
),
reached AS (
    SELECT id, id AS origin FROM links GROUP BY id HAVING id = min(other)
    UNION
    SELECT other, origin FROM reached JOIN links USING (id) WHERE origin < other
),
labelled AS (SELECT id, min(origin) AS sequence_id FROM reached GROUP BY id)
SELECT id, sequence_id, count(*) OVER whole AS sequence_size, min(time) OVER whole AS sequence_start
FROM labelled JOIN placed USING (id) WINDOW whole AS (PARTITION BY sequence_id)
"""

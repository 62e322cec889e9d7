"""Traffic and fare jobs: busiest airports, cheapest fares per route and day, quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.config import run_folder, table_path, warehouse_root
from fareflow.operators import fares, forecast, traffic
from fareflow.operators.lineage import checkpoint
from fareflow.plans import inputs
from fareflow.schemas import FARE_CALENDAR
from fareflow.sources.files import append_table, read_table

# Fares found before this date train the forecast; those of later searches are forecast.
FORECAST_FROM = "2025-08-01"

# DuckDB: endpoint traffic per airport code.
TRAFFIC_SQL = """
SELECT airport_code, count(*) AS traffic FROM (
  SELECT startingAirport AS airport_code FROM itineraries
  UNION ALL SELECT destinationAirport FROM itineraries) WHERE airport_code IS NOT NULL
GROUP BY airport_code
"""

AIRPORT_TRAFFIC_SQL = TRAFFIC_SQL

AIRPORT_VISITS_SQL = """
SELECT airport_code FROM (
  SELECT startingAirport AS airport_code FROM itineraries
  UNION ALL SELECT destinationAirport FROM itineraries) WHERE airport_code IS NOT NULL
"""

DISTINCT_ENDPOINT_AIRPORTS_SQL = f"SELECT DISTINCT airport_code FROM ({AIRPORT_VISITS_SQL})"

TOP_AIRPORTS_SQL = f"""
SELECT airport_code, traffic, rank::INTEGER AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY traffic DESC, airport_code) AS rank FROM ({TRAFFIC_SQL}))
WHERE rank <= 100
"""


APPROX_TOP_AIRPORTS_SQL = f"""
SELECT airport_code, traffic AS traffic_estimate FROM (
  SELECT *, row_number() OVER (ORDER BY traffic DESC, airport_code) AS r FROM ({TRAFFIC_SQL}))
WHERE r <= 20
"""


def _routes_between_sql(n: int) -> str:
    return f"""
SELECT * FROM itineraries
WHERE startingAirport IN (SELECT airport_code FROM (
        SELECT airport_code, row_number() OVER (ORDER BY traffic DESC, airport_code) AS r FROM ({TRAFFIC_SQL})) WHERE r <= {n})
  AND destinationAirport IN (SELECT airport_code FROM (
        SELECT airport_code, row_number() OVER (ORDER BY traffic DESC, airport_code) AS r FROM ({TRAFFIC_SQL})) WHERE r <= {n})
"""


ROUTES_BETWEEN_TOP_AIRPORTS_SQL = f"""
SELECT legId, searchDate, flightDate, startingAirport, destinationAirport, totalFare, ingested_at
FROM ({_routes_between_sql(100)})
"""


def _cheapest_sql(source: str) -> str:
    return f"""
SELECT startingAirport, destinationAirport, flightDate, legId, searchDate,
  CASE WHEN totalFare IS NULL OR isnan(totalFare) THEN NULL ELSE totalFare END AS totalFare
FROM (
  SELECT *, row_number() OVER (PARTITION BY startingAirport, destinationAirport, flightDate
    ORDER BY (totalFare IS NULL OR isnan(totalFare)),
             CASE WHEN totalFare IS NULL OR isnan(totalFare) THEN 0 ELSE totalFare END,
             legId NULLS LAST, searchDate NULLS LAST, ingested_at) AS r
  FROM ({source}))
WHERE r = 1
"""


CHEAPEST_FARE_PER_ROUTE_DAY_SQL = _cheapest_sql("SELECT * FROM itineraries")


def _calendar_sql(source: str) -> str:
    return f"""
SELECT startingAirport AS start_airport, destinationAirport AS dest_airport,
  CAST(totalFare AS VARCHAR) AS price, flightDate AS date
FROM ({_cheapest_sql(source)})
"""


PROJECT_FARE_CALENDAR_SQL = _calendar_sql("SELECT * FROM itineraries")

# The fare calendar a stream converges to: the lowest valid fare per route and day.
FARE_CALENDAR_UPSERT_SQL = """
SELECT startingAirport AS start_airport, destinationAirport AS dest_airport,
  CAST(min(CASE WHEN isnan(totalFare) THEN NULL ELSE totalFare END) AS VARCHAR) AS price, flightDate AS date
FROM itineraries GROUP BY startingAirport, destinationAirport, flightDate
"""
FARE_CALENDAR_LOAD_SQL = _calendar_sql(_routes_between_sql(100))
CHEAPEST_FARES_TOP10_SQL = _calendar_sql(_routes_between_sql(10))


# DuckDB: the exact columns of the booking curve (valid fares per route and days between
# search and flight: their number and the cheapest).
BOOKING_CURVE_COUNTS_SQL = """
SELECT startingAirport AS start_airport, destinationAirport AS dest_airport,
  (flightDate - searchDate)::INTEGER AS days_to_departure, count(*) AS fare_count, min(totalFare) AS min_fare
FROM itineraries WHERE totalFare IS NOT NULL AND NOT isnan(totalFare)
GROUP BY ALL
"""


# DuckDB: changes of an itinerary's cheapest valid fare between consecutive search dates.
FARE_CHANGE_EVENTS_SQL = """
SELECT legId, prev_search_date, search_date, prev_fare, fare, fare - prev_fare AS change FROM (
  SELECT legId, lag(searchDate) OVER w AS prev_search_date, searchDate AS search_date,
    lag(fare) OVER w AS prev_fare, fare
  FROM (SELECT legId, searchDate, min(totalFare) AS fare FROM itineraries
        WHERE totalFare IS NOT NULL AND NOT isnan(totalFare) GROUP BY ALL)
  WINDOW w AS (PARTITION BY legId ORDER BY searchDate))
WHERE prev_fare IS NOT NULL AND fare <> prev_fare
"""


def airport_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.airport_visits(inputs.itineraries(spark, data_dir))


def airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.airport_traffic(inputs.itineraries(spark, data_dir))


def distinct_endpoint_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.distinct_endpoint_airports(inputs.itineraries(spark, data_dir))


def top_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.top_airports(inputs.itineraries(spark, data_dir), 100)


def routes_between_top_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = traffic.routes_between_top_airports(inputs.itineraries(spark, data_dir), 100)
    return rows.select("legId", "searchDate", "flightDate", "startingAirport", "destinationAirport", "totalFare", "ingested_at")


def approx_top_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.heavy_hitter_airports(inputs.itineraries(spark, data_dir), 20)


FARE_WHEN_ASKED_SQL = """
WITH tickets AS (
    SELECT request_id, received_at, unnest(t) AS t, unnest(range(len(t))) AS pos
    FROM (SELECT request_id, any_value(received_at) AS received_at, any_value(candidate_tickets) AS t FROM ranking_requests GROUP BY request_id)
),
asked AS (
    SELECT request_id, pos, t.offerId, t.totalFare AS asked_fare, t.startAirport AS start, t.destAirport AS dest, received_at,
        CASE WHEN regexp_full_match(t.departureDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(t.departureDate AS DATE) END AS date
    FROM tickets
),
landed AS (
    SELECT startingAirport AS start, destinationAirport AS dest, flightDate AS date, ingested_at, min(totalFare) AS fare
    FROM itineraries WHERE totalFare IS NOT NULL AND NOT isnan(totalFare) GROUP BY ALL
)
SELECT request_id, pos, offerId, asked_fare, fare AS seen_fare, ingested_at AS seen_at
FROM asked a ASOF LEFT JOIN landed l ON a.start = l.start AND a.dest = l.dest AND a.date = l.date AND a.received_at >= l.ingested_at
"""

SELF_TRANSFER_FARES_SQL = """
WITH t AS (
    SELECT startingAirport AS a, destinationAirport AS b, flightDate AS d, totalFare AS fare,
           TRY_CAST(split_part(segmentsDepartureTimeEpochSeconds, '||', 1) AS BIGINT) AS departs,
           TRY_CAST(split_part(segmentsArrivalTimeEpochSeconds, '||', -1) AS BIGINT) AS arrives
    FROM itineraries WHERE totalFare IS NOT NULL AND NOT isnan(totalFare)
),
pairs AS (
    SELECT x.a AS start_airport, y.b AS dest_airport, x.d AS date, x.b AS via_airport, round(x.fare + y.fare, 2) AS fare
    FROM t x JOIN t y ON y.a = x.b AND y.departs BETWEEN x.arrives + 7200 AND x.arrives + 21600
    WHERE x.a <> y.b AND trim(x.a) <> '' AND trim(x.b) <> '' AND trim(y.b) <> ''
),
best AS (
    SELECT start_airport, dest_airport, date, arg_min((via_airport, fare), (fare, via_airport)) AS p FROM pairs GROUP BY ALL
),
through AS (SELECT a AS start_airport, b AS dest_airport, d AS date, round(min(fare), 2) AS through_fare FROM t GROUP BY ALL)
SELECT start_airport, dest_airport, date, p[1] AS via_airport, p[2] AS fare, through_fare
FROM best LEFT JOIN through USING (start_airport, dest_airport, date)
WHERE through_fare IS NULL OR through_fare > p[2]
"""


def cheapest_fare_per_route_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return fares.cheapest_fare(inputs.itineraries(spark, data_dir))


def project_fare_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return fares.project_fare_calendar(fares.cheapest_fare(inputs.itineraries(spark, data_dir)))


def cheapest_fares_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheapest fare per route and day between the ten busiest airports."""
    return fares.fare_calendar(inputs.itineraries(spark, data_dir), 10)


def route_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return fares.route_fare_quantiles(inputs.itineraries(spark, data_dir))


def fare_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare movements: each change of an itinerary's cheapest fare between search dates."""
    return fares.fare_change_events(inputs.itineraries(spark, data_dir))


def fare_by_days_to_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking curve: valid fares per route by days before departure (count, min, median)."""
    return fares.fare_by_days_to_departure(inputs.itineraries(spark, data_dir))


def load_fare_calendar(itins: DataFrame, warehouse: str, n: int = 100) -> DataFrame:
    """Append the fare calendar between the ``n`` busiest airports to ``predict_price_info``
    and return the appended rows."""
    path = table_path(warehouse, "predict_price_info")
    load_id = append_table(fares.fare_calendar(itins, n), path)
    return read_table(itins.sparkSession, path, FARE_CALENDAR, load_id)


def fare_calendar_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fare calendar job: one plan from the landed table to the appended fare rows."""
    return load_fare_calendar(inputs.itineraries(spark, data_dir), warehouse_root(spark))


def self_transfer_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips that two separately bought tickets make possible, or cheaper than any single ticket."""
    return fares.self_transfer_fares(inputs.itineraries(spark, data_dir))


def fare_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every itinerary of the later searches will cost, learned from the fares before them.

    The error of the forecasts, beside that of the median fare, is appended to ``fare_forecast_errors``.
    """
    path = run_folder(spark, "forecast")
    daily = forecast.daily_fares(inputs.itineraries(spark, data_dir))
    later = F.col("searchDate") >= F.lit(FORECAST_FROM).cast("date")
    forecast.train_forecast(checkpoint(daily.where(~later)), path)
    forecasts = checkpoint(forecast.forecast(spark, path, daily.where(later)))
    append_table(forecast.forecast_errors(spark, path, forecasts), table_path(warehouse_root(spark), "fare_forecast_errors"))
    return forecasts


def fare_when_asked(spark: SparkSession, data_dir: str) -> DataFrame:
    return fares.fares_when_asked(inputs.ranking_requests(spark, data_dir), inputs.itineraries(spark, data_dir))

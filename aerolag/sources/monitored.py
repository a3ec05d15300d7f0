"""Default airports to poll for weather."""

from pyspark.sql import DataFrame, SparkSession

# Fifty of the busiest airports in the United States: IATA code, latitude and longitude.
BUSIEST_AIRPORTS = (
    ("ATL", 33.6407, -84.4277),
    ("LAX", 33.9425, -118.4081),
    ("ORD", 41.9742, -87.9073),
    ("DFW", 32.8998, -97.0403),
    ("DEN", 39.8561, -104.6737),
    ("JFK", 40.6413, -73.7781),
    ("SFO", 37.6213, -122.3790),
    ("SEA", 47.4502, -122.3088),
    ("LAS", 36.0840, -115.1537),
    ("MCO", 28.4312, -81.3081),
    ("EWR", 40.6895, -74.1745),
    ("PHX", 33.4373, -112.0078),
    ("IAH", 29.9902, -95.3368),
    ("MIA", 25.7959, -80.2870),
    ("BOS", 42.3656, -71.0096),
    ("MSP", 44.8848, -93.2223),
    ("DTW", 42.2162, -83.3554),
    ("FLL", 26.0726, -80.1527),
    ("PHL", 39.8721, -75.2411),
    ("LGA", 40.7769, -73.8740),
    ("BWI", 39.1754, -76.6683),
    ("SLC", 40.7899, -111.9791),
    ("DCA", 38.8521, -77.0377),
    ("SAN", 32.7338, -117.1933),
    ("TPA", 27.9755, -82.5332),
    ("PDX", 45.5898, -122.5951),
    ("STL", 38.7487, -90.3700),
    ("BNA", 36.1245, -86.6782),
    ("AUS", 30.1975, -97.6664),
    ("HOU", 29.6454, -95.2789),
    ("MDW", 41.7868, -87.7522),
    ("OAK", 37.7213, -122.2208),
    ("SJC", 37.3626, -121.9290),
    ("CLE", 41.4117, -81.8498),
    ("RDU", 35.8776, -78.7875),
    ("MCI", 39.2976, -94.7139),
    ("IND", 39.7173, -86.2944),
    ("PIT", 40.4915, -80.2329),
    ("CMH", 39.9980, -82.8919),
    ("SAT", 29.5337, -98.4698),
    ("CVG", 39.0488, -84.6678),
    ("MEM", 35.0421, -89.9767),
    ("MSY", 29.9934, -90.2580),
    ("JAX", 30.4941, -81.6879),
    ("OMA", 41.3032, -95.8941),
    ("OKC", 35.3931, -97.6007),
    ("ABQ", 35.0402, -106.6090),
    ("BUF", 42.9405, -78.7322),
    ("DAL", 32.8481, -96.8518),
    ("HNL", 21.3245, -157.9251),
)


def default_monitored_airports(spark: SparkSession) -> DataFrame:
    """Build a fallback ``monitored_airports`` table from ``BUSIEST_AIRPORTS``."""
    values_sql = ", ".join(
        f"('{code}', {lat}D, {lon}D)" for code, lat, lon in BUSIEST_AIRPORTS
    )
    return spark.sql(
        f"VALUES {values_sql} AS monitored(airport_code, latitude, longitude)"
    )

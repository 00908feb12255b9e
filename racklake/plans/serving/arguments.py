"""Validate lookup arguments for a single call or a table of requests."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from racklake.functions.rules import SUPPORTED_SENSORS, is_supported
from racklake.functions.text import parse_integer
from racklake.sources.tables import read_table

OK, BAD_REQUEST, NOT_FOUND = 200, 400, 404


@dataclass(frozen=True)
class CountArgument:
    """An integer argument from 1 to ``maximum``, with a default."""

    name: str
    default: int
    maximum: int

    def require(self, value: int) -> None:
        """Raise ``ValueError`` unless the value is an integer in the allowed range."""
        if type(value) is not int or not 1 <= value <= self.maximum:
            raise ValueError(
                f"{self.name} must be a whole number from 1 to {self.maximum}"
            )

    def parse(self, raw_value: Column) -> Column:
        """Parse a string argument, returning the default if it is missing and null if invalid."""
        parsed = parse_integer(raw_value)
        validated = F.when(parsed.between(1, self.maximum), parsed.cast("int"))
        return F.when(raw_value.isNull(), self.default).otherwise(validated)


DAYS = CountArgument("days", default=7, maximum=90)
LIMIT = CountArgument("limit", default=50, maximum=1000)


def require_supported_sensor(sensor: str) -> None:
    """Raise ``ValueError`` unless ``sensor`` exactly matches a supported sensor type."""
    if sensor not in SUPPORTED_SENSORS:
        raise ValueError(
            f"Unsupported sensor type {sensor!r}; choose from {SUPPORTED_SENSORS}"
        )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add each request's ``status`` and, for valid requests, the resolved arguments."""
    endpoint = F.col("endpoint")
    sensor = F.col("sensor_arg")
    sensor_required = endpoint.isin("latest", "stats")
    sensor_optional = endpoint == "anomalies"
    status = (
        F.when(
            ~(sensor_required | sensor_optional | (endpoint == "sensors")), NOT_FOUND
        )
        .when(sensor_required & ~is_supported("sensor_arg"), NOT_FOUND)
        .when(
            sensor_optional & (sensor != "") & ~is_supported("sensor_arg"), BAD_REQUEST
        )
        .when((endpoint == "stats") & F.col("day_count").isNull(), BAD_REQUEST)
        .when(sensor_optional & F.col("row_limit").isNull(), BAD_REQUEST)
        .otherwise(OK)
    )
    arguments = {
        "sensor_type": F.when(
            (sensor_required | sensor_optional) & (sensor != ""), sensor
        ),
        "day_count": F.when(endpoint == "stats", DAYS.parse(F.col("days_arg"))),
        "row_limit": F.when(sensor_optional, LIMIT.parse(F.col("limit_arg"))),
    }
    return (
        requests.withColumns(arguments)
        .withColumn("status", status)
        .withColumns(
            {name: F.when(F.col("status") == OK, F.col(name)) for name in arguments}
        )
    )


def validate_read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lookup request's status and arguments, with defaults applied."""
    validated = validate_requests(read_table(spark, data_dir, "read_requests"))
    return validated.select(
        "request_id", "status", "sensor_type", "day_count", "row_limit"
    )

"""Aggregate forecast error metrics. Rows with a null actual or forecast are ignored."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, sqrt, try_divide, when


def mae(actual: Column, forecast: Column) -> Column:
    """Return the mean absolute error."""
    return avg(F.abs(_forecast_error(actual, forecast)))


def mse(actual: Column, forecast: Column) -> Column:
    """Return the mean squared error."""
    error = _forecast_error(actual, forecast)
    return avg(error * error)


def rmse(actual: Column, forecast: Column) -> Column:
    """Return the root mean squared error."""
    return sqrt(mse(actual, forecast))


def smape(actual: Column, forecast: Column) -> Column:
    """Return the symmetric mean absolute percentage error (0 to 200), treating 0/0 as zero error."""
    denominator = F.abs(actual.cast("double")) + F.abs(forecast)
    ratio = when(denominator == 0, 0.0).otherwise(
        try_divide(F.abs(_forecast_error(actual, forecast)), denominator)
    )
    return 200 * avg(ratio)


def _forecast_error(actual: Column, forecast: Column) -> Column:
    return forecast.cast("double") - actual

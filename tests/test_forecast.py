"""Price forecasts on a made-up series and on the quotes."""

import datetime as dt

import numpy as np

from precoflow.plans import forecast
from precoflow.plans.quotes import read_quotes


def series(spark, values):
    months = [dt.date(2020 + i // 12, i % 12 + 1, 1) for i in range(len(values))]
    return spark.createDataFrame([("ETANOL", m, float(v)) for m, v in zip(months, values, strict=True)], "product string, month date, median_price double")


def forecasts(spark, values):
    return [tuple(r)[1:] for r in forecast.forecast_prices(series(spark, values)).orderBy("month").collect()]


def test_tested_months_do_not_see_their_own_prices(spark):
    values = 5 + np.sin(np.arange(40) / 5)
    usual, raised = forecasts(spark, values), forecasts(spark, [*values[:-6], *(values[-6:] * 2)])
    assert len(usual) == 12 and usual[0][0] == dt.date(2022, 11, 1) and usual[-1][0] == dt.date(2023, 10, 1)
    assert [r[1] for r in usual[:6]] == [r[1] for r in raised[:6]]
    assert usual[6][1] < raised[6][1] and usual[5][2] == values[-1] and usual[6][2] is None


def test_short_series_are_left_out(spark):
    assert forecasts(spark, [5.0] * 29) == [] and len(forecasts(spark, [5.0] * 30)) == 12
    assert forecast.forecast_prices(series(spark, [])).count() == 0


def test_forecasts_beat_the_year_earlier_price(spark, data_root):
    medians = forecast.monthly_medians(read_quotes(spark, f"{data_root}/sf0.01"))
    errors = forecast.forecast_errors(forecast.forecast_prices(medians), medians).collect()
    assert len(errors) == 4 and all(r.months == 6 for r in errors)
    assert sum(r.forecast_error for r in errors) < sum(r.year_earlier_error for r in errors) / 2

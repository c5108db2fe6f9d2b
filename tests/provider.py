"""Fake weather provider with a stubbed HTTP transport."""

import sys
from datetime import datetime, timedelta
from functools import partial
from urllib.parse import parse_qsl, urlsplit
from urllib.request import Request

from pyspark import cloudpickle

from skyledger.sources.provider import Provider, Response

cloudpickle.register_pickle_by_value(sys.modules[__name__])

URL_TEMPLATE = "https://weather.invalid/?from={start}&to={end}&of={parameters}&at={latitude},{longitude}"


def make_fake_provider(faults: dict[float, Response], **limits) -> Provider:
    """Build a provider that returns the latitude's entry in ``faults``, else 1 for all measures."""
    limits = {"calls_per_second": 1000, "connections": 2, "backoff_s": 0.001, **limits}
    return Provider(URL_TEMPLATE, transport=partial(_fake_reply, faults), **limits)


def _fake_reply(
    faults: dict[float, Response], request: Request, _timeout_s: float
) -> Response:
    params = dict(parse_qsl(urlsplit(request.full_url).query))
    hours = (
        datetime.fromisoformat(params["from"]) + timedelta(hours=n) for n in range(25)
    )
    measure_values = ",1" * len(params["of"].split(","))
    lines = (
        f"{params['at']},{hour:%Y-%m-%dT%H:%M:%SZ}{measure_values}" for hour in hours
    )
    body = "\n".join([f"lat,lon,validdate,{params['of']}", *lines])
    return faults.get(float(params["at"].split(",")[0]), Response(200, body))

"""A fake postcode service with a simulated clock, for use inside Spark tasks."""

import json
import sys
from collections import Counter
from urllib.parse import parse_qs, urlsplit

from pyspark import cloudpickle

from pinpost.sources.service import HttpReply, PostcodeService, RequestPolicy

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LATENCY_S = 0.01


def candidates(lat: float, lon: float) -> list[dict] | None:
    """Return one candidate with a latitude-based postcode if ``lon`` is negative, else None."""
    fields = {"postcode": f"P{lat}", "admin_district": "Ash", "region": None}
    return [{**fields, "latitude": lat, "longitude": lon}] if lon < 0 else None


class FakeService:
    """A fake transport and clock with fault injection.

    ``faults`` maps a request's first latitude to the exception or response for each attempt.
    """

    def __init__(self, faults: dict[float, list] | None = None):
        self.troubles = faults or {}
        self.attempts = Counter()
        self.time = 0.0

    def now(self) -> float:
        return self.time

    def wait_until(self, timestamp: float) -> None:
        self.time = max(self.time, timestamp)

    def __call__(self, url: str, payload: str | None, timeout_s: float) -> HttpReply:
        assert urlsplit(url).path == "/postcodes"
        if payload is None:
            query_params = parse_qs(urlsplit(url).query)
            points = [(float(query_params["lat"][0]), float(query_params["lon"][0]))]
            result = candidates(*points[0])
        else:
            points = [
                (p["latitude"], p["longitude"])
                for p in json.loads(payload)["geolocations"]
            ]
            assert len(points) <= 100
            result = [{"result": candidates(*point)} for point in points]

        key = points[0][0]
        self.attempts[key] += 1
        fault = next(iter(self.troubles.get(key, [])[self.attempts[key] - 1 :]), None)
        self.time += timeout_s if isinstance(fault, TimeoutError) else LATENCY_S
        if isinstance(fault, Exception):
            raise fault
        return fault or HttpReply(
            200, None, json.dumps({"status": 200, "result": result})
        )


def make_fake_service(spark, folder, faults=None, **policy) -> PostcodeService:
    fake = FakeService(faults)
    url = "https://service.invalid/"
    return PostcodeService(spark, url, str(folder), RequestPolicy(**policy), fake, fake)

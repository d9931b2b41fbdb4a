import time
from concurrent.futures import ThreadPoolExecutor, wait
from datetime import timedelta

import pytest

from flightops.functions.clock import DAY, HOUR
from flightops.sources import tables
from flightops.sources.leases import lease
from tests import build
from tests.build import NOON, at

NOW = at(30)
EXPIRED_TIMES = (NOW - 3 * DAY, NOW - DAY)
RETAINED_TIMES = (NOW - DAY + timedelta(seconds=1), NOW + HOUR, NOW + HOUR)


def test_lease_expires_only_when_holder_stops_renewing(warehouse):
    lease_dir = warehouse.root / "lease"
    acquisition_order = []
    (lease_dir / f"until-{time.time() + 1}-killed").create_text("")

    def acquire_lease():
        with lease(lease_dir):
            acquisition_order.append("second")

    with ThreadPoolExecutor(1) as pool, lease(lease_dir, timedelta(seconds=3)):
        wait([pool.submit(acquire_lease)], timeout=5)
        acquisition_order.append("first")
    assert acquisition_order == ["first", "second"]

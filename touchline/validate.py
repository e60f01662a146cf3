"""Validate a stored warehouse: python -m touchline.validate WAREHOUSE_FOLDER

Prints the checks, the seconds of each serving query and the table footprints, and
exits with an error if a check fails or a query exceeds its limit."""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from touchline.plans import lifecycle
from touchline.sources.store import Warehouse


def main(folder: str) -> None:
    warehouse = Warehouse(SparkSession.builder.getOrCreate(), folder)
    report, latencies, footprint = lifecycle.validate_warehouse(warehouse)
    report.show(1000, truncate=False)
    for name, seconds in latencies.items():
        print(f"{name}: {seconds:.2f} s")
    footprint.show(1000, truncate=False)
    lifecycle.require_valid(report, latencies)


if __name__ == "__main__":
    main(sys.argv[1])

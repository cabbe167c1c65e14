"""Layout of the stores one pipeline keeps under a single root folder.

    <root>/landing/service=S/year=YYYY/month=MM/   landed raw files
    <root>/bronze/<service>/                        raw records + lineage, by src_year/src_month/run_id
    <root>/bronze_load_runs/                        load log, one row per (run, file)
    <root>/deliveries/                              checked deliveries, one row per announced or landed file
    <root>/lookup/taxi_zones/                       stored zone lookup
    <root>/silver/trips/                            silver, by service_type/pickup_month
    <root>/gold/dim_zone/                           zone dimension
    <root>/gold/fct_trips/                          trip fact, by service_type/pickup_month
    <root>/coverage/ledger_csv/                     coverage ledger (CSV with header)
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Store:
    root: str

    def _p(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def landing(self) -> str:
        return self._p("landing")

    def bronze(self, service: str) -> str:
        return self._p("bronze", service)

    @property
    def load_runs(self) -> str:
        return self._p("bronze_load_runs")

    @property
    def deliveries(self) -> str:
        return self._p("deliveries")

    @property
    def lookup(self) -> str:
        return self._p("lookup", "taxi_zones")

    @property
    def silver(self) -> str:
        return self._p("silver", "trips")

    @property
    def dim_zone(self) -> str:
        return self._p("gold", "dim_zone")

    @property
    def fact(self) -> str:
        return self._p("gold", "fct_trips")

    @property
    def ledger(self) -> str:
        return self._p("coverage", "ledger_csv")

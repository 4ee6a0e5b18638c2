"""Load, aggregate and analyse origin-destination trips on Apache Spark."""

from tripyard.operators.boxes import Box
from tripyard.plans.ingestion import Ingestion, ingest
from tripyard.plans.warehouse import UnknownLoadError, Warehouse
from tripyard.session import build_session
from tripyard.sources.landing import LandingFolder

__all__ = [
    "Box",
    "Ingestion",
    "LandingFolder",
    "UnknownLoadError",
    "Warehouse",
    "build_session",
    "ingest",
]

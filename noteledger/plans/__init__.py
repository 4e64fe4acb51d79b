"""Clinical pipelines and reports, composed from ``noteledger.operators``."""

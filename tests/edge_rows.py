"""Hand-written billing rows that exercise the reports' edge cases (all values made up)."""

from __future__ import annotations

from ledgerlens.sources.billing import BILLING_DDL

L0: list = []
L1 = [("team", "web"), ("env", "prod")]
L2 = [("env", "prod"), ("team", "web")]
LN = [("goog-gke-node", "")]
LV = [("goog-gke-volume", "")]
LX = [(None, "x")]
LY = [("team", None)]

JSON = {
    "L0": "[]",
    "L1": '[{"key":"team","value":"web"},{"key":"env","value":"prod"}]',
    "L2": '[{"key":"env","value":"prod"},{"key":"team","value":"web"}]',
    "LN": '[{"key":"goog-gke-node","value":""}]',
    "LV": '[{"key":"goog-gke-volume","value":""}]',
    "LY": '[{"key":"team","value":null}]',
}

CE = "Compute Engine"


def row(month, service, sku, cost, currency, amount, unit, labels, credits, sku_id=None):
    """One billing row in the export layout; fields the reports do not read are NULL."""
    return (
        "ACCOUNT-1",
        ("svc", service),
        (sku_id, sku),
        None,
        None,
        None,
        None if labels is None else [{"key": k, "value": v} for k, v in labels],
        None,
        None,
        cost,
        currency,
        (None, None, amount, unit),
        None if credits is None else [{"name": n, "amount": a} for n, a in credits],
        (month,),
    )


EDGE_ROWS = [
    row("202401", CE, "N1 Core", 200.0, "USD", 10.0, "hour", L1, [("Sustained", -30.0), ("Promo", -20.0)]),
    row("202401", CE, "N1 Ram", 60.0, "USD", 5.0, "gibibyte hour", L0, [("Promo", -5.0), ("Promo", -5.0)]),
    row("202401", CE, "N1 Core", 150.0, "USD", 8.0, "hour", L2, []),
    row("202401", CE, "Preemptible N1 Core", 130.0, "USD", 40.0, "hour", LN, [("Promo", -40.0)]),
    row("202401", CE, "Disk", 100.004, "USD", 1.0, "gibibyte month", LV, []),
    row("202401", CE, "Network Egress", 100.005, "USD", 2.0, "gibibyte", None, None),
    row("202401", CE, "License", 7.0, "USD", 1.0, "hour", LX, []),
    row("202401", "Cloud SQL", "DB RAM", 300.0, "USD", 6.0, "gibibyte hour", L0, []),
    row("202401", "Cloud SQL", "DB Cpu", 110.0, "EUR", 3.0, "hour", LY, [(None, None)]),
    row("202401", "Cloud Storage", "Standard", 25.0, "USD", 9.0, "gibibyte month", L0, [("Promo", -25.0)]),
    row("202401", "Cloud Storage", "Refund", -4.0, "USD", 0.0, "gibibyte month", L0, []),
    row("202401", "Cloud Storage", "Archive", 0.004, "USD", 1.0, "gibibyte month", L0, []),
    row("202401", "Pub/Sub", "Network Egress", 120.0, "USD", 4.0, "gibibyte", L0, [("Promo", -120.0)]),
    row("202402", CE, "N1 Core", 999.0, "USD", 50.0, "hour", L1, []),
]


def billing_frame(spark, rows=EDGE_ROWS):
    return spark.createDataFrame(rows, BILLING_DDL)

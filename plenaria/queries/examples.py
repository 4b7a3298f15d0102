"""Default filters and search terms for the queries."""

import datetime as dt

from plenaria import labels
from plenaria.operators.filters import Selection

HALF_YEAR_FILTER = Selection(last_days=180)
ONE_YEAR_FILTER = Selection(start=dt.date(2025, 1, 1), end=dt.date(2025, 12, 31))
ALL_FILTERS = Selection(
    start=dt.date(2024, 3, 1),
    end=dt.date(2026, 6, 30),
    authors=("Brunundilha", "Lúcia Torvubral", "Poder Executivo", "Mesa Diretora"),
    statuses=(labels.APPROVED, labels.REJECTED, labels.DISCUSSING),
    bill_pattern="^pl|/202[45]",
)

HISTORY_SEARCH_TERM = "26/2025|éder|rejeit"
SUMMARY_SEARCH_TERM = "aprovado|COMISSÃO|26/2025"

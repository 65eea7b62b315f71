"""DuckDB statements that state what jobs return, for cross-checking them.

Each statement runs over the feed tables registered as views under their own
names (``user_order_log``, ``user_order_log_inc``, ``user_activity_log``,
``customer_research``, ``price_log``). The statements are kept as ``.sql``
files in ``starmart/sql``, one per job and named after it; all of them start
from the common definitions in ``staged_order_lines.sql`` (staged lines and the
facts after a history load and the daily loads of 2024-01-01 to 2024-03-31).
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
COMMON = "staged_order_lines"


def _statement(name: str) -> str:
    body = (SQL_DIR / f"{name}.sql").read_text().strip()
    prelude = (SQL_DIR / f"{COMMON}.sql").read_text().strip()
    return f"{prelude}\n{body}\n"


ORACLE_SQL: dict[str, str] = {
    p.stem: _statement(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if p.stem != COMMON
}

"""Billing parameters: the period, the tax rate and the statement texts."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

# Colombian VAT (IVA) applied to every commission.
VAT_RATE = Decimal("0.19")

# Merchant status that makes a merchant billable, compared exactly.
ACTIVE_STATUS = "Active"

# Status values counted as successful and as failed calls, compared exactly.
SUCCESSFUL = "Successful"
UNSUCCESSFUL = "Unsuccessful"

# Spanish month names used in statement subjects, January to December.
MONTH_NAMES_ES = (
    "Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio",
    "Julio", "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre",
)

# Statement texts: subject prefix, greeting, introduction, attachment note, closing.
SUBJECT_PREFIX = "Resumen de Facturación - "
GREETING = "Buen día:"
INTRO = "Esta tabla muestra los valores facturados por sus consultas de {months}."
ATTACHMENT_NOTE = "La hoja de cálculo adjunta incluye también el número de consultas de cada mes."
CLOSING = "Gracias por usar el servicio."

# Suffix of the workbook attached to each statement.
WORKBOOK_SUFFIX = "_factura.xlsx"


@dataclass(frozen=True)
class BillingPeriod:
    """A half-open billing period [start, end) of whole days.

    Calls are billed when ``start <= date_api_call < end``; a call at midnight
    of ``end`` belongs to the next period.
    """

    start: dt.date
    end: dt.date

    @staticmethod
    def of(start: str | dt.date, end: str | dt.date) -> "BillingPeriod":
        s = dt.date.fromisoformat(start) if isinstance(start, str) else start
        e = dt.date.fromisoformat(end) if isinstance(end, str) else end
        if e <= s:
            raise ValueError(f"empty billing period [{s}, {e})")
        return BillingPeriod(s, e)

    @property
    def start_text(self) -> str:
        return f"{self.start.isoformat()} 00:00:00"

    @property
    def end_text(self) -> str:
        return f"{self.end.isoformat()} 00:00:00"

    def months(self) -> list[dt.date]:
        """First days of the calendar months the period touches."""
        out = []
        m = self.start.replace(day=1)
        while m < self.end:
            out.append(m)
            m = (m.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        return out

    def month_words(self) -> str:
        """Spanish month names of the period: 'Julio y Agosto 2024' for July-August 2024.

        The year follows each run of months that fall in the same year.
        """
        months = self.months()
        by_year: dict[int, list[str]] = {}
        for m in months:
            by_year.setdefault(m.year, []).append(MONTH_NAMES_ES[m.month - 1])
        parts = []
        for year, names in by_year.items():
            words = names[0] if len(names) == 1 else ", ".join(names[:-1]) + " y " + names[-1]
            parts.append(f"{words} {year}")
        return " y ".join(parts)

    def month_phrase(self) -> str:
        """The period as a phrase in a sentence: 'julio y agosto de 2024'."""
        by_year: dict[int, list[str]] = {}
        for m in self.months():
            by_year.setdefault(m.year, []).append(MONTH_NAMES_ES[m.month - 1].lower())
        parts = []
        for year, names in by_year.items():
            words = names[0] if len(names) == 1 else ", ".join(names[:-1]) + " y " + names[-1]
            parts.append(f"{words} de {year}")
        return " y ".join(parts)

    def label(self) -> str:
        """A folder-safe name of the period: '2024-07-01_2024-09-01'."""
        return f"{self.start.isoformat()}_{self.end.isoformat()}"

    def subject(self) -> str:
        return SUBJECT_PREFIX + self.month_words()


DEFAULT_PERIOD = BillingPeriod(dt.date(2024, 7, 1), dt.date(2024, 9, 1))


@dataclass(frozen=True)
class BillingPolicy:
    """How invoice lines are grouped and priced where billing views differ.

    discount_basis: 'amount' takes the band rate as a share of the amount;
        'units' subtracts rate x successful calls as pesos.
    unpriced: 'null' keeps NULL amounts for usage without contract or tier;
        'zero' bills it at 0.00.
    grain: 'identity' bills per (name, NIT, email); 'name' per name alone,
        merging namesakes under the smallest NIT and its smallest email.
    null_keys: 'keep' bills groups with a NULL name, NIT or email; 'drop'
        leaves them out.
    """

    discount_basis: str = "amount"
    unpriced: str = "null"
    grain: str = "identity"
    null_keys: str = "keep"

    def __post_init__(self):
        allowed = {"discount_basis": ("amount", "units"), "unpriced": ("null", "zero"),
                   "grain": ("identity", "name"), "null_keys": ("keep", "drop")}
        for field, values in allowed.items():
            if getattr(self, field) not in values:
                raise ValueError(f"{field} must be one of {values}")


# Invoice lines as billed: NULL amounts keep unpriced usage visible.
DEFAULT_POLICY = BillingPolicy()
# The spreadsheet-and-email view: incomplete keys dropped, unpriced usage at zero.
SPREADSHEET_POLICY = BillingPolicy(unpriced="zero", null_keys="drop")
# The ledger view: per name, discount as rate x calls.
LEDGER_POLICY = BillingPolicy(discount_basis="units", grain="name")

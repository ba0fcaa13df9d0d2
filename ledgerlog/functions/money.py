"""Money arithmetic, using decimals so that sums do not depend on partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, log1p, signum, when

from ledgerlog.schemas import MONEY, MONEY_TOTAL

DEBIT = "DEBIT"
CREDIT = "CREDIT"

# The placeholder that reports use for amounts with no currency.
NO_CURRENCY = "0"


def parse_signed_money(text: Column) -> Column:
    """Parse a number with an optional exponent to three decimal places; null on overflow.

    Near-zero values are detected as doubles first, because rescaling a decimal such as
    ``1e-999999999`` requires as many digits as the magnitude of its exponent.
    """
    is_negligible = F.abs(text.try_cast("double")) < 1e-4
    return when(is_negligible, lit(0).cast(MONEY)).otherwise(text.try_cast(MONEY))


def zero_if_null(amount: Column | str) -> Column:
    """Cast an amount to ``MONEY_TOTAL``, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(MONEY_TOTAL)


def total(amount: Column | str) -> Column:
    """Sum an amount column, returning 0 if there are no non-null values."""
    return zero_if_null(F.sum(amount))


def times(amount: Column, count: Column) -> Column:
    """Multiply an amount by ``count`` and cast the result to ``MONEY_TOTAL``."""
    return (amount * count).cast(MONEY_TOTAL)


def signed_log(amount: Column) -> Column:
    """Apply a sign-preserving log transform that maps zero to zero."""
    return signum(amount) * log1p(F.abs(amount))


def amount_for_types(*types: str) -> Column:
    """Return a transaction's amount if its type exactly matches one of ``types``, else null."""
    return when(col("type").isin(*types), col("amount"))


def reporting_currency(currency: Column | str = "currency") -> Column:
    """Return a row's currency for reporting, replacing null with ``NO_CURRENCY``."""
    return coalesce(currency, lit(NO_CURRENCY))


def lowest_balance() -> Column:
    """Return the lower of a transaction's two closing balances, ignoring nulls."""
    return least("payment_balance", "new_balance")


def is_overdrawn() -> Column:
    """Return whether either of a transaction's closing balances is negative. Never null."""
    return coalesce(lowest_balance() < 0, lit(False))


def overdraft_depth() -> Column:
    """Return the overdraft amount after a transaction, or null if the user is not overdrawn."""
    return when(is_overdrawn(), -lowest_balance())


def balance_gap() -> Column:
    """Return the payment balance minus the subscription balance after a transaction."""
    return col("payment_balance") - col("new_balance")


def reported_gap() -> Column:
    """Return the payment balance minus the subscription balance, as reported in a sync error."""
    return col("payment_balance") - col("subscription_balance")

"""Business rules of the ledger, gathered in one immutable object.

Every rule the transaction job applies (which status counts as successful,
which metadata phrase marks a maintenance fee, which assets carry an early
withdrawal fee and at what rate, how types map to cash-flow signs) lives
here, so a deployment can change a rule without touching the operators.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LedgerRules:
    # Status value, compared exactly, that marks a transaction as successful.
    success_status: str = "success"
    # Metadata phrase (matched ignoring case, anywhere in the JSON text) that
    # turns a transaction into a monthly maintenance fee.
    maintenance_phrase: str = "monthly maintenance fee deduction"
    maintenance_type: str = "maintenance_fee"
    # Asset names, compared exactly, whose early withdrawals are charged.
    fee_assets: tuple[str, ...] = ("Risevest Real Estate", "Risevest Fixed Income")
    # Early withdrawal ("breakage") fee rate and the type of the fee rows.
    fee_rate: float = 0.025
    fee_type: str = "breakage_fee"
    deposit_type: str = "deposit"
    withdrawal_type: str = "withdrawal"
    transfer_type: str = "internal_transfer"
    # Funding source labels: transfers come from the dollar wallet.
    transfer_funding: str = "Flex Dollar"
    default_funding: str = "mobile money"
    # Fill value for missing labels and for the missing customer id.
    unknown_label: str = "unknown"
    # Fill value for missing timestamps, in seconds since the epoch.
    fill_epoch_seconds: int = 0
    # Decimal type of money columns.
    money_precision: int = 18
    money_scale: int = 2

    @property
    def outflow_types(self) -> tuple[str, ...]:
        """Types whose amounts leave the customer's account."""
        return (self.withdrawal_type, self.maintenance_type, self.fee_type)

    @property
    def money_type(self) -> str:
        return f"decimal({self.money_precision},{self.money_scale})"

    @property
    def total_type(self) -> str:
        """Decimal type of money totals."""
        return f"decimal(38,{self.money_scale})"


DEFAULT_RULES = LedgerRules()

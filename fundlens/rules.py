"""Business constants of the event-fund reports, gathered in one place.

Every report takes a ``Rules`` instance so that a team can change a constant
(say, a new collection portfolio) without touching the operators.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    # Franchise category code of event-fund franchises; compared as exact text.
    fund_category: str = "2"
    # Fee types: 6 is the initial fee, 4 the replanned fee.
    initial_fee_type: int = 6
    replanned_fee_type: int = 4
    # Client types admitted to the portfolio reports, to the mirror-fund exception,
    # and to the member metrics of the profile report.
    portfolio_client_types: tuple[int, ...] = (15, 17)
    mirror_client_type: int = 16
    metric_client_type: int = 15
    # Fund statuses 10 (rescinding) and 11 (rescinded) leave the projection report.
    excluded_fund_statuses: tuple[int, ...] = (10, 11)
    # Fund status 12: the ball was held.
    completed_fund_status: int = 12
    # Member statuses that mean the member is gone.
    excluded_member_statuses: tuple[int, ...] = (8, 9, 11, 13)
    # Collection portfolios of the actuals report.
    collection_portfolios: tuple[int, ...] = (2428, 2574, 2248, 2485)
    # Text that marks a mirror fund, matched case-insensitively inside fund_name.
    mirror_fund_marker: str = "fundo espelho"
    # The account type whose balance is reported, and the credit direction code.
    account_type: str = "SPDX"
    credit_direction: str = "CRED"
    # Account types the reports know.
    known_account_types: tuple[str, ...] = ("SPDX", "OTHER", "CP")
    # A bill with this charge type is not a receipt.
    excluded_charge_type: int = 12
    # Fee payments: second approval strictly after this time; description must not
    # mention this word (any letter case).
    approval_cutoff: _dt.datetime = _dt.datetime(2026, 3, 15, 0, 0, 0)
    excluded_description_text: str = "margem"
    # Exact catalog service names of the franchise fee services (percent signs are
    # plain characters, not wildcards).
    fee_service_names: tuple[str, ...] = (
        "FEE/CERIMONIAL - MC FRANQUIA %",
        "%%CERIMONIAL VIVA%%",
    )
    # An item whose parent service has this exact name also marks a fee payment.
    fee_parent_service_name: str = "FEE/CERIMONIAL - MC FRANQUIA %"
    # Fewer whole days than this from clearing to the ball make a last instalment.
    last_instalment_days: int = 90
    # Reference time of the point-in-time reports (overdue bills, ball readiness).
    as_of: _dt.datetime = _dt.datetime(2026, 3, 15, 0, 0, 0)


DEFAULT_RULES = Rules()

# Revenue type labels of the fee payment report: last instalment and advance.
LAST_INSTALMENT_LABEL = "ULTIMA PARCELA"
ADVANCE_LABEL = "ANTECIPAÇÃO"

# Yes/no labels: the own-unit flag uses Sim/Não, the own-account flag SIM/NÃO.
OWN_UNIT_LABELS = ("Sim", "Não")
OWN_ACCOUNT_LABELS = ("SIM", "NÃO")

# Fund status codes 1..14 and their display text.
FUND_STATUS_LABELS = {
    1: "Não mapeado",
    2: "Mapeado",
    3: "Em negociação",
    4: "Concorrente",
    5: "Comum",
    6: "Juntando",
    7: "Junção",
    8: "Unificando",
    9: "Unificado",
    10: "Rescindindo",
    11: "Rescindido",
    12: "Realizado",
    13: "Desistente",
    14: "Pendente",
}

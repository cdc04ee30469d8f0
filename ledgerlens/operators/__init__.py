"""Table operators the reports are composed of."""
from ledgerlens.operators.components import components
from ledgerlens.operators.credits import credit_name_or_blank, explode_credits
from ledgerlens.operators.joins import null_safe_join
from ledgerlens.operators.labels import label_pairs
from ledgerlens.operators.running import first_crossing

__all__ = [
    "components",
    "credit_name_or_blank",
    "explode_credits",
    "first_crossing",
    "label_pairs",
    "null_safe_join",
]

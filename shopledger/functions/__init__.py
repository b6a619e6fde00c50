"""Column expressions shared by reports, rules and loads."""

from shopledger.functions.columns import (
    city_label,
    display_name,
    money,
    report_name,
)
from shopledger.functions.parsing import (
    amount_from_double,
    amount_from_text,
    customer_id_from_text,
    date_from_text,
    fits_length,
    is_amount_text,
    is_customer_id_text,
    stored_text,
)

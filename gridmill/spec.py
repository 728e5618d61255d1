"""Feed specification: the fixed vocabulary of a monthly order-export feed.

Everything that is a property of the feed rather than of the data lives here:
the workbook name pattern, the accepted file type, known export header names,
the envelope (lineage) columns, the payload fields promoted to typed columns and
the order in which kinds are applied. Tab titles and business keys are data:
they come from the ``tab_kinds`` table.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from types import MappingProxyType
from typing import Mapping

# Export header names the loader knows, mapped to their column names. The
# generic snake-case rule gives the same result for all of them; the map is an
# override hook and also marks which columns are "known" in header inventories.
KNOWN_HEADERS: Mapping[str, str] = MappingProxyType({
    "Order Name": "order_name",
    "Created At": "created_at",
    "Total": "total",
    "Subtotal": "subtotal",
    "Total Taxes": "total_taxes",
    "Shipping Lines Total Price (include Discount)": "shipping_lines_total_price_include_discount",
    "Total Lineitems Quantity": "total_lineitems_quantity",
    "Financial Status": "financial_status",
    "Fulfillment Status": "fulfillment_status",
    "Currency": "currency",
    "Current Total Price": "current_total_price",
    "Current Subtotal Price": "current_subtotal_price",
    "Current Total Tax": "current_total_tax",
    "Payment Gateway Name": "payment_gateway_name",
    "Customer ID": "customer_id",
    "Lineitem ID": "lineitem_id",
    "Lineitem Product ID": "lineitem_product_id",
    "Lineitem SKU": "lineitem_sku",
    "Lineitem Title": "lineitem_title",
    "Lineitem Price": "lineitem_price",
    "Lineitem Variant Compare At Price": "lineitem_variant_compare_at_price",
    "Lineitem Discount Allocations Discount Group Code": "lineitem_discount_allocations_discount_group_code",
    "Lineitem Discount Allocations Discount Codes": "lineitem_discount_allocations_discount_codes",
    "Lineitem Discount Allocations Total Amount": "lineitem_discount_allocations_total_amount",
    "Lineitem Tax Lines Prices": "lineitem_tax_lines_prices",
    "Lineitem Tax Lines Rates": "lineitem_tax_lines_rates",
    "Lineitem Quantity": "lineitem_quantity",
    "Lineitem Fulfilled Quantity": "lineitem_fulfilled_quantity",
    "Lineitem Refunded Quantity": "lineitem_refunded_quantity",
    "Lineitem Fulfillment Status": "lineitem_fulfillment_status",
    "Shipping Lines Codes": "shipping_lines_codes",
    "Shipping Lines IDs": "shipping_lines_ids",
    "Lineitem Last Successful Fulfillment Date": "lineitem_last_successful_fulfillment_date",
    "Transactions Authorization": "transactions_authorization",
    "Updated At": "updated_at",
    "Cancelled At": "cancelled_at",
    "Last Refund Date": "last_refund_date",
    "Lineitem Variant Option 1": "lineitem_variant_option_1",
    "Lineitem Variant Option 2": "lineitem_variant_option_2",
    "Lineitem Variant Option 3": "lineitem_variant_option_3",
    "Business Code": "business_code",
    "Lineitem Variant Inventory Item Cost": "lineitem_variant_inventory_item_cost",
    "Lineitem Current Vendor": "lineitem_current_vendor",
    "Lineitem Product Type": "lineitem_product_type",
    "Lineitem Product Option": "lineitem_product_option",
    "Customer Orders Count": "customer_orders_count",
    "Discount Codes": "discount_codes",
    "Discount Codes (Code)": "discount_codes_code",
})

# The ten envelope columns of a staged row. A sheet column whose normalised
# name is one of these never reaches the payload.
ENVELOPE_COLUMNS: tuple[str, ...] = (
    "source",
    "sheet_kind",
    "source_file_id",
    "source_file_name",
    "source_yyyymm",
    "source_row_number",
    "drive_modified_time",
    "row_hash",
    "ingested_at",
    "updated_ingestion_at",
)

# The seven lineage columns stamped on every normalised row (and hashed).
LINEAGE_COLUMNS: tuple[str, ...] = ENVELOPE_COLUMNS[:7]

# Python's str.strip() whitespace: U+0009-000D, 001C-0020, 0085, 00A0, 1680,
# 2000-200A, 2028, 2029, 202F, 205F, 3000.
PY_WHITESPACE: str = (
    "".join(chr(c) for c in range(0x09, 0x0E))
    + "".join(chr(c) for c in range(0x1C, 0x21))
    + "\u0085\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

SPREADSHEET_MIME = "application/vnd.google-apps.spreadsheet"


@dataclass(frozen=True)
class FeedSpec:
    """Parameters of one feed. The defaults describe the monthly order exports."""

    # Whole-name match; group 1 is the month. (?U) makes \\d accept any Unicode
    # decimal digit; \\A and \\z refuse a trailing newline that $ would allow.
    name_pattern: str = r"(?U)\Amonthly_order_(\d{6})\z"
    spreadsheet_mime: str = SPREADSHEET_MIME
    known_headers: Mapping[str, str] = field(default_factory=lambda: KNOWN_HEADERS)
    envelope: tuple[str, ...] = ENVELOPE_COLUMNS
    # Payload fields promoted to typed main-table columns.
    text_fields: tuple[str, ...] = ("order_name", "lineitem_id", "lineitem_sku", "shipping_lines_ids")
    time_fields: tuple[str, ...] = ("created_at", "updated_at", "cancelled_at")
    # Order in which kinds of one file are applied in a file-by-file load.
    kind_order: tuple[str, ...] = ("order", "shipping", "cancel", "expired")
    error_text_limit: int = 8000
    # Audit window of the documented first load.
    backfill_from: str = "202207"
    backfill_to: str = "202606"


DEFAULT_SPEC = FeedSpec()

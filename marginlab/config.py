"""Business configuration: code lists, cutover periods and factors.

Everything company-specific lives here so that the operators stay generic.
A different bottler passes its own :class:`PnlConfig`.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class PnlConfig:
    # VAT factor by which on-invoice condition amounts are divided.
    vat: float = 1.12
    # Company code whose ledgers are read, and the P&L account range (text compare).
    company: str = "4100"
    pnl_account_low: str = "300000000"
    pnl_account_high: str = "899999999"
    local_ledger: str = "L1"
    leading_ledger: str = "0L"
    # Cutover periods: billing keys gain the sales item number, the
    # concentrate price variance and incidence base change, memos move to billing.
    item_grain_from: str = "2024004"
    incidence_from: str = "2024001"
    current_memos_from: str = "2024012"
    # Share of gross revenue kept as incidence base before the incidence cutover.
    incidence_base_factor: float = 1 - 0.093
    # Sales document types that are free goods (marketing, not financial volume).
    free_goods_doc_types: tuple = ("YDME", "ZMKT")
    finished_goods_type: str = "ZFER"
    empties_type: str = "ZEMP"
    export_group: str = "EXPORT"
    co2_group: str = "CO2"
    service_group: str = "SERVICE"
    # Billing condition types.
    price_adjustment_condition: str = "YLP2"
    fixed_vat_conditions: tuple = ("YIC2", "YIC4", "YPA2")
    fixed_plain_conditions: tuple = ("YDIF",)
    variable_condition: str = "ZA01"
    pickup_condition: str = "YLP9"
    memo_condition: str = "YADJ"
    # Rebate condition codes: six DMI codes and sixteen variable codes.
    dmi_rebate_codes: tuple = ("YRB3", "YRB5", "YRBB", "YRBL", "YRBT", "YRBN")
    variable_rebate_codes: tuple = ("YRBA", "YRB0", "YRB2", "YRBI", "YRBJ", "YRBK", "YRB4", "YRB6",
                                    "YRB1", "YRBC", "YRBM", "YRBS", "YRBO", "YRBR", "YRBP", "YRBQ")
    # Uploaded discount kinds, in the order of the dfr_* measures.
    off_invoice_kinds: tuple = (
        ("dfr_fixed", "DFR Fixed Discount"),
        ("dfr_variable", "DFR Variable Discount"),
        ("dfr_pickup", "DFR Pick-up Discount"),
        ("dfr_promo", "DFR Promo"),
        ("dfr_delivery_penalty", "DFR Delivery Penalty"),
        ("dfr_fallout", "DFR Fallout"),
        ("dfr_dmi", "DFR DMI"),
        ("dfr_dmi_fallout", "DFR DMI Fallout"),
    )
    memo_kinds: tuple = (
        ("memo_fixed", "DFR Fixed Discount"),
        ("memo_variable", "DFR Variable Discount"),
        ("memo_pickup", "DFR Pick-up Discount"),
        ("memo_promo", "DFR Promo"),
    )
    adjustment_kinds: tuple = (
        ("adj_fixed", "DFR Fixed Discount"),
        ("adj_variable", "DFR Variable Discount"),
        ("adj_pickup", "DFR Pick-up Discount"),
        ("adj_promo", "DFR Promo"),
        ("adj_dmi", "DFR DMI"),
    )
    # Functional area derived from the profit centre's operating unit.
    unit_to_area: tuple = (("MU", "B30"), ("LU", "B24"), ("CU", "B24"), ("HO", "B24"), ("TU", "B23"))
    transport_area: str = "B23"
    transport_unit: str = "TU"
    not_assigned: str = "xx"
    # Equipment classes and trade statuses.
    vending: str = "Vending"
    not_vending: str = "Not Vending"
    in_trade: str = "In Trade"
    not_in_trade: str = "Not In Trade"
    idle_vending_receiver: str = "OD"
    local_currency: str = "MYR"


DEFAULT_CONFIG = PnlConfig()

# Ingredient and packaging components carrying usage, price and revaluation
# variances, and the imported component that carries revaluation only.
MATERIAL_COMPONENTS = ("sugar_sweetener", "compounding", "resin", "preform", "pet_bottles", "cans",
                       "closures_crowns", "labels", "corrugate", "co2", "imp_mother_sku_upl")
REVALUATION_ONLY_COMPONENTS = ("imp_mother_sku_upl",)
# Components absorbing a pool: component -> variance kind of its pool.
ABSORPTION_COMPONENTS = (("excise_tax", "abs"), ("oh_var_specific", "abs"),
                         ("oh_fixed_specific", "abs"), ("tolling_fee_toller", "tolling"))
STANDARD_ONLY_COMPONENTS = ("repacking", "energy", "management_fee", "haulage")
# All twenty component rates of a cost version.
COST_COMPONENTS = ("concentrate", "sugar_sweetener", "compounding", "resin", "preform", "pet_bottles",
                   "cans", "closures_crowns", "labels", "corrugate", "co2", "excise_tax",
                   "tolling_fee_toller", "oh_var_specific", "oh_fixed_specific", "imp_mother_sku_upl",
                   "repacking", "energy", "management_fee", "haulage")

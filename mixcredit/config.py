"""Labels and column sets that give the model exports their meaning.

The exports carry their semantics in text: a role name in the variable map, a
marker inside the product name, a total-geography name. They are gathered in
one frozen object so a team with other labels can pass its own.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Labels:
    # Geography name of the total rows that duplicate the geography detail.
    total_geography: str = "TOTGC"
    # Role of driver columns that are not part of the decomposition.
    exclude_role: str = "Exclude"
    # Roles that receive no credit through traffic.
    base_roles: tuple[str, ...] = (
        "Intercept",
        "Actual",
        "Predict",
        "Residual",
        "Temperature",
        "Fourier_season",
        "Seasonality",
        "Store_Count",
        "Baidu index",
    )
    # Roles of the observed value, the prediction and the residual.
    actual_role: str = "Actual"
    predict_role: str = "Predict"
    residual_role: str = "Residual"
    # Role of the sales-model driver that explains sales by traffic.
    mediator_role: str = "Traffic"
    # Substrings of product_map.product that mark the two model kinds.
    sales_marker: str = "Sales Unit"
    traffic_marker: str = "Traffic"
    # Driver columns holding the observed and the fitted value.
    fit_variables: tuple[str, ...] = ("_Actual", "_FinlFit")
    # Substrings of tracking columns (current / previous period copies).
    tracking_markers: tuple[str, ...] = ("_CUR", "_PRV")
    # File-name prefix of office lock files.
    lock_prefix: str = "~$"
    # Spend key levels, coarse to fine.
    spend_key_levels: tuple[str, ...] = field(
        default=("var_chn1", "var_chn2", "var_chn3", "var_chn4")
    )

    @property
    def fit_roles(self) -> tuple[str, str]:
        return (self.actual_role, self.predict_role)

    @property
    def fit_and_residual_roles(self) -> tuple[str, str, str]:
        return (self.actual_role, self.predict_role, self.residual_role)


DEFAULT_LABELS = Labels()

# Identifier columns of a wide export row, in sheet order.
IDS = (
    "IPweight",
    "prodkey",
    "Prodname",
    "Prodlvl",
    "geogkey",
    "Geogname",
    "Geoglvl",
    "BRAND",
    "week",
)
# Columns that tie a row to its export file.
FILE_COLUMNS = ("model_id", "source_path", "exported_at")

# One model, channel, week and geography at one product level: the unit in
# which the traffic model and the sales model are linked.
CELL = ("model_id", "channel", "week", "Geogname", "Prodlvl", "geogkey", "Geoglvl")

# Long standard table, in output order.
STANDARD_COLUMNS = (
    "model_id",
    "week",
    "IPweight",
    "prodkey",
    "Prodname",
    "Prodlvl",
    "geogkey",
    "Geogname",
    "Geoglvl",
    "BRAND",
    "variable",
    "decomp_unit",
    "var_map",
    "var_key",
    "group2",
    "group3",
    "group4",
    "channel",
    "product",
    "season",
    "year",
    "mat",
    "sold_price",
    "net_price",
    "bumpup_factor",
    "decomp_unit_bump",
    "decomp_value",
    "decomp_NetRevenue",
)
TRAFFIC_COLUMNS = (
    "traffic_contri",
    "actual_weekly",
    "traffic_weekly",
    "traffic_unit",
    "traffic_mkt",
)
ADJUSTED_COLUMNS = (
    "decomp_unit_adjust",
    "decomp_value_adjust",
    "decomp_NetRevenue_adjust",
)
REDISTRIBUTED_COLUMNS = STANDARD_COLUMNS + TRAFFIC_COLUMNS + ADJUSTED_COLUMNS

# Fixed reporting order of the weekly detail; remaining columns follow.
DETAIL_ORDER = (
    "week",
    "Prodlvl",
    "Geoglvl",
    "variable",
    "season",
    "IPweight",
    "var_map",
    "group2",
    "group3",
    "group4",
    "var_key",
    "year",
    "mat",
    "metric",
    "decomp_unit_bump",
    "net_price",
    "decomp_NetRevenue",
    "decomp_unit_adjust",
    "decomp_NetRevenue_adjust",
    "traffic_unit",
    "traffic_mkt",
    "channel",
    "Geogname",
    "Prodname",
    "geogkey",
    "prodkey",
    "BRAND",
    "product",
    "traffic_contri",
    "actual_weekly",
    "traffic_weekly",
    "sold_price",
    "decomp_value",
    "decomp_value_adjust",
    "decomp_unit",
    "bumpup_factor",
)

SUMMARY_KEYS = (
    "metric",
    "mat",
    "season",
    "channel",
    "Geogname",
    "Prodlvl",
    "Geoglvl",
    "variable",
    "IPweight",
    "var_map",
    "group2",
    "group3",
    "group4",
    "var_key",
    "year",
    "Prodname",
    "geogkey",
    "prodkey",
    "BRAND",
    "product",
)
SUMMARY_SUMS = (
    "decomp_unit_bump",
    "decomp_NetRevenue",
    "decomp_unit_adjust",
    "decomp_NetRevenue_adjust",
    "traffic_unit",
    "traffic_mkt",
    "decomp_value",
    "decomp_value_adjust",
    "decomp_unit",
)
SUMMARY_MEANS = ("net_price", "sold_price", "bumpup_factor")

FIT_KEYS = ("channel", "Geogname", "product", "week", "season", "year", "mat", "metric")
# Fit measure name and the detail column it sums.
FIT_MEASURES = (
    ("unitbump", "decomp_unit_bump"),
    ("netvalue", "decomp_NetRevenue"),
    ("grossvalue", "decomp_value"),
    ("unit", "decomp_unit"),
)

SPEND_KEYS = (
    "mkt",
    "variable_key",
    "var_map",
    "var_chn1",
    "var_chn2",
    "var_chn3",
    "var_chn4",
    "week",
    "metric_name",
)
SPEND_MEASURES = (
    "actual_spending_rmb",
    "metric",
    "clicks",
    "impressions",
    "engagement",
    "pr_value_rmb",
    "views",
)
# Spend measures carried onto contributions.
ATTACHED_SPEND_MEASURES = ("actual_spending_rmb", "metric", "impressions", "clicks")

CONTRIBUTION_KEYS = (
    "model_id",
    "channel",
    "week",
    "Geogname",
    "Prodlvl",
    "geogkey",
    "Geoglvl",
    "product",
    "Prodname",
    "prodkey",
    "BRAND",
    "season",
    "var_map",
    "var_key",
    "group2",
    "group3",
    "group4",
    "year",
    "mat",
)
CONTRIBUTION_SUMS = ("decomp_unit", "decomp_value", "decomp_unit_adjust", "decomp_value_adjust")

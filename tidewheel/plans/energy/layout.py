"""Schema of the yearly fuel files. Header spellings vary by year, so fields are matched by position."""

PLANT_FIELDS = [
    "plant_id",
    "combined_heat_and_power_plant",
    "nuclear_unit_id",
    "plant_name",
    "operator_name",
    "operator_id",
    "state",
    "census_region",
    "grid_region",
    "reserved",
    "naics_code",
    "eia_sector_number",
    "sector_name",
    "prime_mover",
    "fuel_type_code",
    "fuel_group_code",
    "reserved_1",
    "reserved_2",
    "physical_unit_label",
]
MONTHLY_MEASURES = [
    "quantity",
    "elec_quantity",
    "mmbtuper_unit",
    "tot_mmbtu",
    "elec_mmbtu",
    "netgen",
]
MONTHS = [
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
]
MONTHLY_FIELDS = [
    f"{measure}_{month}" for measure in MONTHLY_MEASURES for month in MONTHS
]

TOTAL_FUEL = "total_fuel_consumption_quantity"
ELECTRIC_FUEL = "electric_fuel_consumption_quantity"
NET_GENERATION = "net_generation_megawatthours"
YEARLY_FIELDS = [
    TOTAL_FUEL,
    ELECTRIC_FUEL,
    "total_fuel_consumption_mmbtu",
    "elec_fuel_consumption_mmbtu",
    NET_GENERATION,
]

FIELDS = [*PLANT_FIELDS, *MONTHLY_FIELDS, *YEARLY_FIELDS, "year"]
# All other fields are strings.
FIELD_TYPES = {
    **dict.fromkeys(
        ["plant_id", "nuclear_unit_id", "naics_code", "eia_sector_number", "year"],
        "int",
    ),
    **dict.fromkeys([*MONTHLY_FIELDS, *YEARLY_FIELDS], "double"),
}
# Doubles cannot represent every decimal exactly, so the layers also keep the raw text of the fields that reports sum.
SUMMED_FIELDS = [TOTAL_FUEL, ELECTRIC_FUEL, NET_GENERATION]
AS_WRITTEN = "as_written"

# Columns excluded from silver, by exact name and by prefix.
SILVER_EXCLUDED_COLUMNS = ["operator_id"]
SILVER_EXCLUDED_PREFIXES = [
    "reserved",
    "netgen_",
    "elec_mmbtu",
    "tot_mmbtu",
    "mmbtuper_unit_",
    "elec_quantity_",
    "quantity_",
]

# File names start with the prefix followed by the year. Column names come from the exemplar year's header.
FILE_PREFIX = "fuel_"
EXEMPLAR_YEAR = 2011
SILVER_YEARS = range(2008, 2022)

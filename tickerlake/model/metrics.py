"""Source field names of the financial metrics that map to warehouse columns."""

# Time series with one value per fiscal quarter, in column order.
QUARTERLY_METRICS = (
    "assetTurnoverTTM",
    "bookValue",
    "cashRatio",
    "currentRatio",
    "ebitPerShare",
    "eps",
    "ev",
    "fcfMargin",
    "fcfPerShareTTM",
    "grossMargin",
    "inventoryTurnoverTTM",
    "longtermDebtTotalAsset",
    "longtermDebtTotalCapital",
    "longtermDebtTotalEquity",
    "netDebtToTotalCapital",
    "netDebtToTotalEquity",
    "netMargin",
    "operatingMargin",
    "payoutRatioTTM",
    "pb",
    "peTTM",
    "pfcfTTM",
    "pretaxMargin",
    "psTTM",
    "ptbv",
    "quickRatio",
    "receivablesTurnoverTTM",
    "roaTTM",
    "roeTTM",
    "roicTTM",
    "rotcTTM",
    "salesPerShare",
    "sgaToSale",
    "tangibleBookValue",
    "totalDebtToEquity",
    "totalDebtToTotalAsset",
    "totalDebtToTotalCapital",
    "totalRatio",
)

# Time series with one value per fiscal year, in column order.
ANNUAL_METRICS = (
    "bookValue",
    "cashRatio",
    "currentRatio",
    "ebitPerShare",
    "eps",
    "ev",
    "fcfMargin",
    "grossMargin",
    "inventoryTurnover",
    "longtermDebtTotalAsset",
    "longtermDebtTotalCapital",
    "longtermDebtTotalEquity",
    "netDebtToTotalCapital",
    "netDebtToTotalEquity",
    "netMargin",
    "operatingMargin",
    "payoutRatio",
    "pb",
    "pe",
    "pfcf",
    "pretaxMargin",
    "ps",
    "ptbv",
    "quickRatio",
    "receivablesTurnover",
    "roa",
    "roe",
    "roic",
    "rotc",
    "salesPerShare",
    "sgaToSale",
    "tangibleBookValue",
    "totalDebtToEquity",
    "totalDebtToTotalAsset",
    "totalDebtToTotalCapital",
    "totalRatio",
)

# Current values, in column order.
SNAPSHOT_METRICS = (
    "10DayAverageTradingVolume",
    "13WeekPriceReturnDaily",
    "26WeekPriceReturnDaily",
    "3MonthADReturnStd",
    "3MonthAverageTradingVolume",
    "52WeekHigh",
    "52WeekHighDate",
    "52WeekLow",
    "52WeekLowDate",
    "52WeekPriceReturnDaily",
    "5DayPriceReturnDaily",
    "assetTurnoverAnnual",
    "assetTurnoverTTM",
    "beta",
    "bookValuePerShareAnnual",
    "bookValuePerShareQuarterly",
    "bookValueShareGrowth5Y",
    "capexCagr5Y",
    "cashFlowPerShareAnnual",
    "cashFlowPerShareQuarterly",
    "cashFlowPerShareTTM",
    "cashPerSharePerShareAnnual",
    "cashPerSharePerShareQuarterly",
    "currentDividendYieldTTM",
    "currentEv/freeCashFlowAnnual",
    "currentEv/freeCashFlowTTM",
    "currentRatioAnnual",
    "currentRatioQuarterly",
    "dividendGrowthRate5Y",
    "dividendPerShareAnnual",
    "dividendPerShareTTM",
    "dividendYieldIndicatedAnnual",
    "ebitdPerShareAnnual",
    "ebitdPerShareTTM",
    "ebitdaCagr5Y",
    "ebitdaInterimCagr5Y",
    "enterpriseValue",
    "epsAnnual",
    "epsBasicExclExtraItemsAnnual",
    "epsBasicExclExtraItemsTTM",
    "epsExclExtraItemsAnnual",
    "epsExclExtraItemsTTM",
    "epsGrowth3Y",
    "epsGrowth5Y",
    "epsGrowthQuarterlyYoy",
    "epsGrowthTTMYoy",
    "epsInclExtraItemsAnnual",
    "epsInclExtraItemsTTM",
    "epsNormalizedAnnual",
    "epsTTM",
    "focfCagr5Y",
    "grossMargin5Y",
    "grossMarginAnnual",
    "grossMarginTTM",
    "inventoryTurnoverAnnual",
    "inventoryTurnoverTTM",
    "longTermDebt/equityAnnual",
    "longTermDebt/equityQuarterly",
    "marketCapitalization",
    "monthToDatePriceReturnDaily",
    "netIncomeEmployeeAnnual",
    "netIncomeEmployeeTTM",
    "netInterestCoverageAnnual",
    "netInterestCoverageTTM",
    "netMarginGrowth5Y",
    "netProfitMargin5Y",
    "netProfitMarginAnnual",
    "netProfitMarginTTM",
    "operatingMargin5Y",
    "operatingMarginAnnual",
    "operatingMarginTTM",
    "payoutRatioAnnual",
    "payoutRatioTTM",
    "pbAnnual",
    "pbQuarterly",
    "pcfShareAnnual",
    "pcfShareTTM",
    "peAnnual",
    "peBasicExclExtraTTM",
    "peExclExtraAnnual",
    "peExclExtraTTM",
    "peInclExtraTTM",
    "peNormalizedAnnual",
    "peTTM",
    "pfcfShareAnnual",
    "pfcfShareTTM",
    "pretaxMargin5Y",
    "pretaxMarginAnnual",
    "pretaxMarginTTM",
    "priceRelativeToS&P50013Week",
    "priceRelativeToS&P50026Week",
    "priceRelativeToS&P5004Week",
    "priceRelativeToS&P50052Week",
    "priceRelativeToS&P500Ytd",
    "psAnnual",
    "psTTM",
    "ptbvAnnual",
    "ptbvQuarterly",
    "quickRatioAnnual",
    "quickRatioQuarterly",
    "receivablesTurnoverAnnual",
    "receivablesTurnoverTTM",
    "revenueEmployeeAnnual",
    "revenueEmployeeTTM",
    "revenueGrowth3Y",
    "revenueGrowth5Y",
    "revenueGrowthQuarterlyYoy",
    "revenueGrowthTTMYoy",
    "revenuePerShareAnnual",
    "revenuePerShareTTM",
    "revenueShareGrowth5Y",
    "roa5Y",
    "roaRfy",
    "roaTTM",
    "roe5Y",
    "roeRfy",
    "roeTTM",
    "roi5Y",
    "roiAnnual",
    "roiTTM",
    "tangibleBookValuePerShareAnnual",
    "tangibleBookValuePerShareQuarterly",
    "tbvCagr5Y",
    "totalDebt/totalEquityAnnual",
    "totalDebt/totalEquityQuarterly",
    "yearToDatePriceReturnDaily",
)

# Date-typed snapshot metrics; all others are numeric.
SNAPSHOT_DATES = ("52WeekHighDate", "52WeekLowDate")

-- Other spellings of currency codes, as one map.
SELECT MAP {'YEN': 'JPY', 'JPN': 'JPY', 'NT$': 'TWD', 'NTD': 'TWD', 'WBTC': 'BTC', 'XBT': 'BTC'}

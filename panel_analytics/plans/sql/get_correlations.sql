SELECT * FROM correlation_result WHERE targetcode = 'EN.ATM.CO2E.PC'

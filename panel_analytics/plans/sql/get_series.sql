SELECT * FROM series WHERE seriescode = 'SP.DYN.LE00.IN'

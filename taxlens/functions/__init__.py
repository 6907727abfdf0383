"""Column expressions: guarded ratios, periods, CFOP classes and labels, CNPJ cleaning, pt-BR text."""

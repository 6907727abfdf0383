"""Operation codes (CFOP) of toll manufacturing: classes and readable labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from taxlens.functions.columns import col_of

# Goods sent out for processing, goods coming back, and the processor's charge.
SHIPMENT = [5901, 6901]
RETURN = [5902, 6902, 5903, 6903]
SERVICE = [5124, 6124, 5125, 6125]
TOLL_CODES = SHIPMENT + RETURN + SERVICE

# Operation class names.
REMESSA = "Remessa"
RETORNO = "Retorno"
INDUSTRIALIZACAO = "Industrialização"
OUTROS = "Outros"

# Readable description of each known code. 5924-6925 carry a label but are
# classed as "Outros".
CFOP_LABELS = {
    5901: "Remessa p/ Industrialização (interna)",
    6901: "Remessa p/ Industrialização (interestadual)",
    5902: "Retorno de Industrialização (interna)",
    6902: "Retorno de Industrialização (interestadual)",
    5903: "Retorno de remessa não aplicada (interna)",
    6903: "Retorno de remessa não aplicada (interestadual)",
    5124: "Cobrança Industrialização (interna)",
    6124: "Cobrança Industrialização (interestadual)",
    5125: "Industrialização s/ trânsito (interna)",
    6125: "Industrialização s/ trânsito (interestadual)",
    5924: "Remessa p/ Industrialização (interna - outra)",
    6924: "Remessa p/ Industrialização (interest. - outra)",
    5925: "Retorno de Industrialização (interna - outra)",
    6925: "Retorno de Industrialização (interest. - outra)",
}


def is_shipment(cfop="cfop") -> Column:
    return col_of(cfop).isin(SHIPMENT)


def is_return(cfop="cfop") -> Column:
    return col_of(cfop).isin(RETURN)


def is_service(cfop="cfop") -> Column:
    return col_of(cfop).isin(SERVICE)


def operation_class(cfop="cfop") -> Column:
    c = col_of(cfop)
    return (F.when(c.isin(SHIPMENT), F.lit(REMESSA))
            .when(c.isin(RETURN), F.lit(RETORNO))
            .when(c.isin(SERVICE), F.lit(INDUSTRIALIZACAO))
            .otherwise(F.lit(OUTROS)))


def _label_map() -> Column:
    pairs = []
    for code, label in CFOP_LABELS.items():
        pairs += [F.lit(code), F.lit(label)]
    return F.create_map(*pairs)


def cfop_label(cfop="cfop") -> Column:
    """``'5901 - Remessa p/ Industrialização (interna)'``; unknown codes give the code alone."""
    c = col_of(cfop)
    text = c.cast("string")
    label = F.try_element_at(_label_map(), c)
    return F.when(label.isNull(), text).otherwise(F.concat(text, F.lit(" - "), label))

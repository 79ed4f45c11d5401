"""Source file layouts: formats, sheets and column headers."""

from __future__ import annotations

import json
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class FileLayout:
    """The expected file layout for one source kind.

    Attributes:
        table: The target landing table.
        extensions: Accepted file extensions.
        headers: Mapping from each field to its header or accepted header aliases.
        sheet: The workbook sheet to read, or several to try in order. Defaults to the first sheet.
        optional: Fields whose column may be absent.
        by_prefix: Fields matched by prefix, allowing trailing text such as the month name.
        by_suffix: Whether all headers may match by suffix, allowing extra leading words.
    """

    table: str
    extensions: tuple[str, ...]
    headers: dict[str, str | tuple[str, ...]]
    sheet: str | tuple[str, ...] | None = None
    optional: tuple[str, ...] = ()
    by_prefix: tuple[str, ...] = ()
    by_suffix: bool = False

    @property
    def sheets(self) -> tuple[str, ...]:
        """The sheet names to try, in order."""
        return (self.sheet,) if isinstance(self.sheet, str) else self.sheet or ()


# Layouts of the files that branches deliver to the inbox, with their source system headers.
INBOX_LAYOUTS = {
    "checkins": FileLayout(
        "checkin_log",
        (".csv",),
        {
            "login": "USUÁRIO",
            "user_name": "NOME USUÁRIO",
            "event_time": "DATA EVENTO",
            "store_code": "CÓDIGO CLIENTE",
            "store_name": "NOME CLIENTE",
            "city": "CIDADE CLIENTE",
            "state_code": "ESTADO",
            "event_kind": "EVENTO TIME LINE",
        },
    ),
    "orders": FileLayout(
        "order_log",
        (".csv",),
        {
            "order_no": "Pedido",
            "store_code": "Código",
            "store_name": "Cliente",
            "issue_date": "Data de emissão",
            "delivery_date": "Data Estimada de Entrega",
            "invoice_date": "Data de faturamento",
            "order_status": "Situação",
            "order_total": "Valor total do pedido",
            "quantity": "Quantidade solicitada",
            "agent": "Representante",
            "city": "Cidade",
            "state_code": "UF",
            "gross_total": "Valor total bruto",
            "discount_total": "Valor desconto",
        },
    ),
    "plan": FileLayout(
        "route_plan",
        (".xlsx",),
        {
            "supervisor": "Supervisor",
            "rep_name": "Executivo",
            "rep_code": "Cód. vendedor",
            "store_code": "Cód. cliente",
            "store_name": "Nome cliente",
            "channel": "canal",
            "planned_date": ("Data Roteiro", "Datas Roteiro"),
            "city": "cidade",
            "sales_prev": "Net Sales 25",
            "sales_curr": "Net Sales 26",
            "frequency_prev": "Frequência anual 2025",
            "frequency_curr": "Frequência anual 2026",
            "volume_prev": "Volume 25",
            "volume_curr": "Volume 26",
        },
        sheet="Base de Clientes",
        optional=("rep_code", "store_name"),
        by_prefix=("planned_date",),
    ),
    "positions": FileLayout(
        "rep_positions",
        (".xlsx",),
        {
            "rep_code": "(N4) CÓDIGO VEND./RCA",
            "login": ("LOGIN APP", "LOGIN APLICATIVO"),
            "app_name": "NOME APP",
            "closed_on": "ENCERRADA EM",
        },
        sheet="Hierarquia",
        optional=("closed_on",),
        by_suffix=True,
    ),
    "targets": FileLayout(
        "store_targets",
        (".xlsx", ".xlsm"),
        {
            "store_code": "CÓDIGO CLIENTE",
            "category": "CATEGORIA",
            "period_text": "Período",
            "target_type": "Tipo Meta",
            "amount": "Valor",
        },
    ),
}

# All landing zone sources: inbox files, snapshots and billing exports.
LANDING_LAYOUTS = INBOX_LAYOUTS | {
    "org": FileLayout(
        "org_base",
        (".xlsx",),
        {
            "store_code": "Cód. cliente",
            "n1_code": "Cód. Head Vendas (N1)",
            "n1_name": "Nome Head Vendas (N1)",
            "n2_code": "Cód. Gerente Vendas (N2)",
            "n2_name": "Nome Gerente Vendas (N2)",
            "n3_code": "Cód. Executivo Vendas (N3)",
            "n3_name": "Nome Executivo Vendas (N3)",
            "n4_code": "Cód. Representante (N4)",
            "n4_name": "Nome Representante (N4)",
        },
        sheet="Hierarquia Vendas",
    ),
    "registry": FileLayout(
        "store_registry",
        (".xlsx",),
        {"store_code": "Cód. cliente", "store_name": "Cliente"},
        sheet="Planilha1",
    ),
    "sellin/summary": FileLayout(
        "sellin_summary",
        (".xlsx",),
        {
            "year_month": "Ano mês",
            "store_code": "Cód. cliente",
            "store_name": "Cliente",
            "banner": "Bandeira cliente",
            "city": "Cidade",
            "n1_label": "Nome Head Vendas (N1)",
            "n2_label": "Nome Gerente Vendas (N2)",
            "n3_label": "Nome Executivo Vendas (N3)",
            "n4_label": "Nome Vendedor Novo (N4)",
            "budget": "Receita Líquida Orçamento",
            "backlog": "Receita Líquida Carteira Total",
            "revenue": "Receita Líquida",
            "revenue_last_year": "Receita Líquida LY",
        },
    ),
    "sellin/backlog": FileLayout(
        "sellin_backlog",
        (".xlsx",),
        {
            "year_month": "Ano mês",
            "order_no": "Número pedido",
            "order_date": "Data Pedido",
            "store_code": "Cód. cliente",
            "backlog": "Receita Líquida Carteira Total",
        },
    ),
    "sellin/invoices": FileLayout(
        "sellin_invoices",
        (".xlsx",),
        {
            "year_month": "Ano mês",
            "order_no": "Número pedido",
            "order_date": "Data Pedido",
            "invoice_date": "Data Faturamento",
            "store_code": "Cód. cliente",
            "revenue": "Receita Líquida",
        },
    ),
}


def layouts_from_json(document: str) -> dict[str, FileLayout]:
    """Return the landing layouts with JSON overrides for sheets, headers or optional fields.

    For example: ``{"plan": {"sheet": "Roteiro", "headers": {"sales_curr": "Net Sales 27"}}}``. A
    header or sheet may also be a list of accepted names.
    """
    layouts = dict(LANDING_LAYOUTS)
    for kind, overrides in json.loads(document).items():
        if kind not in layouts or not overrides.keys() <= {
            "sheet",
            "headers",
            "optional",
        }:
            raise ValueError(
                f"unknown kind of file or setting: {kind} {sorted(overrides)}"
            )
        layout, new_headers = layouts[kind], overrides.get("headers", {})
        optional = tuple(overrides.get("optional", layout.optional))
        if unknown_fields := {*new_headers, *optional} - layout.headers.keys():
            raise ValueError(f"{kind} has no such fields: {sorted(unknown_fields)}")
        layouts[kind] = replace(
            layout,
            sheet=_list_to_tuple(overrides.get("sheet", layout.sheet)),
            headers=layout.headers
            | {field: _list_to_tuple(names) for field, names in new_headers.items()},
            optional=optional,
        )
    return layouts


def _list_to_tuple(names: str | list[str] | None) -> str | tuple[str, ...] | None:
    return tuple(names) if isinstance(names, list) else names

"""Input table definitions. Column names are in Portuguese, matching the retailer's systems."""

from dataclasses import dataclass


@dataclass(frozen=True)
class InputTable:
    """An input table's name and declared schema. ``dt``, where present, is the load date."""

    name: str
    schema: str
    required: tuple[str, ...] = ()
    landing_format: str = "parquet"

    @property
    def file_name(self) -> str:
        """The table's file or directory name within the input directory."""
        return f"{self.name}.parquet"

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return [definition.split()[0] for definition in self.schema.split(",")]


CUSTOMERS = InputTable(
    "raw_clientes",
    "cliente_id bigint, nome string, cpf string, email string, cidade string, estado string,"
    " data_cadastro string, segmento string, dt date",
    required=("cliente_id", "cpf"),
)
PRODUCTS = InputTable(
    "raw_produtos",
    "produto_id bigint, nome_produto string, categoria string, preco_tabela string, ativo string,"
    " dt date",
    required=("produto_id",),
)
ORDER_LINES = InputTable(
    "raw_itens_pedido",
    "item_id bigint, pedido_id bigint, cliente_id bigint, produto_id bigint, data_item string,"
    " quantidade int, valor_unitario double, dt date",
    required=("item_id",),
)
API_ORDERS = InputTable(
    "raw_pedidos_api",
    "pedido_id bigint, cliente_id bigint, produto_id bigint, data_pedido string,"
    " updated_at string, status string, quantidade int, valor_unitario double, source_page int,"
    " dt date",
    required=("pedido_id",),
    landing_format="json",
)
QUOTES = InputTable(
    "raw_precos_concorrentes",
    "produto_nome string, categoria string, preco double, concorrente string,"
    " disponibilidade string, parser_strategy string, dt date",
    required=("produto_nome", "concorrente"),
)
# The scraping job writes the same table, adding each quote's fetch ID and row position.
SCRAPED_QUOTES = InputTable(
    QUOTES.name, f"fetch_id bigint, row_pos int, {QUOTES.schema}", QUOTES.required
)
STORED_HISTORY = InputTable(
    "historico_clientes",
    "scd_id bigint, cliente_id bigint, nome string, cpf string, email string, cidade string,"
    " estado string, data_cadastro date, segmento string, valid_from timestamp_ntz,"
    " valid_to timestamp_ntz",
)
API_REQUESTS = InputTable(
    "api_respostas",
    "request_id bigint, pull_id bigint, dt date, page int, started_at timestamp_ntz,"
    " finished_at timestamp_ntz, http_status int, retry_after int, body string",
)
PAGE_DOWNLOADS = InputTable(
    "paginas_precos",
    "fetch_id bigint, dt date, url string, fetched_at timestamp_ntz, http_status int, html string",
)
LOAD_REPORTS = InputTable(
    "relatorios_carga",
    "relatorio_id bigint, tabela string, dt date, lote_id bigint, reported_at timestamp_ntz,"
    " linhas_processadas bigint",
)

# These four tables are loaded as full snapshots; quotes are loaded incrementally.
SALES_TABLES = (CUSTOMERS, PRODUCTS, ORDER_LINES, API_ORDERS)
RAW_TABLES = (*SALES_TABLES, QUOTES)

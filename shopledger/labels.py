"""Text values the shop's sheets and dashboard use, kept in one place.

They are data conventions, not code: the capture sheets write them and the
dashboard colours rows by them, so they are compared exactly as written here.
"""

# Default labels written for blank cells: payment method, then customer note.
NO_PAYMENT_METHOD = "No Definido"
NO_CUSTOMER = "Sin Nombre"

# Payment method of a sale on credit, compared trimmed and lower-cased.
CREDIT_METHOD = "fiado"

# Payment method of a sale paid in cash, compared likewise.
CASH_METHOD = "efectivo"

# Inventory status labels: negative stock, stock at or below the minimum, otherwise.
STATUS_NEGATIVE = "REVISAR: Stock Negativo"
STATUS_LOW = "ALERTA: Stock Bajo"
STATUS_OK = "OK"

# Type of an expense that recurs every month, lower-cased.
FIXED_EXPENSE = "fijo"

# Month names as they are typed in expense descriptions, lower-cased.
MONTH_NAMES = [
    "enero", "febrero", "marzo", "abril", "mayo", "junio",
    "julio", "agosto", "septiembre", "octubre", "noviembre", "diciembre",
]

# Allowed payment methods and expense types, lower-cased.
PAYMENT_METHODS = ["efectivo", "tarjeta", "qr", "fiado"]
EXPENSE_TYPES = ["fijo", "variable"]

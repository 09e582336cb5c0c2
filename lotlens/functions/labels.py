"""Enumerated labels of the record tables, in declaration order.

The order matters: the meeting summary's status is the highest label in this order, not
the alphabetically greatest one. Labels are compared case-sensitively when auditing and
ignoring case when conforming raw exports.
"""

# Work shifts.
SHIFTS = ["Day", "Swing", "Night"]

# Production lines.
LINES = ["Line 1", "Line 2", "Line 3", "Line 4"]

# Causes of a line issue.
ISSUES = [
    "Changeover delay",
    "Material shortage",
    "Operator training",
    "Quality hold",
    "Sensor fault",
    "Tool wear",
]

# Inspection results.
RESULTS = ["Pass", "Fail", "Conditional Pass"]

# Shipment statuses; later labels rank higher.
STATUSES = ["Shipped", "Partial", "On Hold", "Backordered"]

# Statuses that keep goods from leaving.
BLOCKED_STATUSES = ["On Hold", "Backordered"]

# Statuses under which goods have left.
OUT_STATUSES = ["Shipped", "Partial"]

# Freight carriers.
CARRIERS = ["UPS Freight", "FedEx Freight", "XPO", "Old Dominion", "Local Truck"]

# Outside customers. The in-house account is read from the shipments (see customer_labels).
CUSTOMERS = [
    "Acme Rail",
    "Midwest Conveyors",
    "NorthStar Ag",
    "Prairie Pumps",
    "Rivertown HVAC",
]

# Destination states.
STATES = ["IA", "IL", "IN", "MI", "OH", "WI"]

# Issue cause -> column name of its count in the per-line issue reports, in report order.
CAUSE_COLUMNS = [
    ("Tool wear", "tool_wear_count"),
    ("Sensor fault", "sensor_fault_count"),
    ("Material shortage", "material_shortage_count"),
    ("Changeover delay", "changeover_delay_count"),
    ("Quality hold", "quality_hold_count"),
    ("Operator training", "operator_training_count"),
]

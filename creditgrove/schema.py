"""Column names, data types and category encodings for the consumer credit data."""

from collections.abc import Mapping

# Raw export columns, in file order. Numeric columns that contain malformed values are declared as strings.
RECORD_TYPES = {
    "record_id": "bigint",
    "customer_id": "bigint",
    "report_month": "date",
    "customer_name": "string",
    "age": "string",
    "ssn": "string",
    "occupation": "string",
    "annual_income": "string",
    "monthly_inhand_salary": "double",
    "num_bank_accounts": "int",
    "num_credit_card": "int",
    "interest_rate": "int",
    "num_of_loan": "string",
    "type_of_loan": "string",
    "delay_from_due_date": "int",
    "num_of_delayed_payment": "string",
    "changed_credit_limit": "string",
    "num_credit_inquiries": "double",
    "credit_mix": "string",
    "outstanding_debt": "string",
    "credit_utilization_ratio": "double",
    "credit_history_age": "string",
    "payment_of_min_amount": "string",
    "total_emi_per_month": "double",
    "amount_invested_monthly": "string",
    "payment_behaviour": "string",
    "monthly_balance": "string",
    "credit_score": "string",
}

# Columns that identify a person or that the model does not use.
NON_MODEL_COLUMNS = (
    "record_id",
    "customer_id",
    "report_month",
    "customer_name",
    "ssn",
    "type_of_loan",
    "credit_mix",
)

# Request payload field name and data type of each model feature, in feature vector order.
PAYLOAD_FEATURE_TYPES = {
    "Age": "float",
    "Annual_Income": "float",
    "Monthly_Inhand_Salary": "float",
    "Num_Bank_Accounts": "int",
    "Num_Credit_Card": "int",
    "Interest_Rate": "int",
    "Num_of_Loan": "float",
    "Delay_from_due_date": "int",
    "Num_of_Delayed_Payment": "float",
    "Changed_Credit_Limit": "float",
    "Num_Credit_Inquiries": "float",
    "Outstanding_Debt": "float",
    "Credit_Utilization_Ratio": "float",
    "Total_EMI_per_month": "float",
    "Amount_invested_monthly": "float",
    "Monthly_Balance": "float",
    "Occupation_Numeric": "int",
    "Credit_History_Age_Numeric": "int",
    "Payment_of_Min_Amount_Numeric": "int",
    "Payment_Behaviour_Numeric": "int",
}

# Known values of each categorical column, in encoding order. Codes start at 1.
CATEGORIES = {
    "occupation": (
        "Scientist",
        "Media_Manager",
        "Musician",
        "Lawyer",
        "Teacher",
        "Developer",
        "Writer",
        "Architect",
        "Mechanic",
        "Entrepreneur",
        "Journalist",
        "Doctor",
        "Engineer",
        "Accountant",
        "Manager",
    ),
    "payment_of_min_amount": ("Yes", "No", "NM"),
    "payment_behaviour": (
        "High_spent_Small_value_payments",
        "High_spent_Medium_value_payments",
        "High_spent_Large_value_payments",
        "Low_spent_Small_value_payments",
        "Low_spent_Medium_value_payments",
        "Low_spent_Large_value_payments",
    ),
    "credit_score": ("Good", "Standard", "Poor"),
}

# Fallback code for null or unrecognized values in each categorical column.
UNKNOWN_CATEGORY_CODES = {
    "occupation": -1,
    "payment_of_min_amount": 0,
    "payment_behaviour": 0,
    "credit_score": 0,
}

# Placeholders that the export uses for an unknown occupation or credit history length.
OCCUPATION_PLACEHOLDER = "_______"
HISTORY_PLACEHOLDER = "NA"

LABEL = "credit_score_numeric"
UNKNOWN, GOOD, STANDARD, POOR = CLASSES = (0, 1, 2, 3)
KNOWN_CLASSES = (GOOD, STANDARD, POOR)
CLASS_CODES = dict(zip(CATEGORIES["credit_score"], KNOWN_CLASSES))
PROBABILITY_COLUMNS = tuple(f"probability_{code}" for code in CLASSES)

FEATURE_TYPES = {
    field_name.lower(): dtype for field_name, dtype in PAYLOAD_FEATURE_TYPES.items()
}
FEATURES = tuple(FEATURE_TYPES)
NUMERIC_FEATURES = tuple(name for name in FEATURES if name in RECORD_TYPES)
STRING_NUMERIC_FEATURES = tuple(
    name for name in NUMERIC_FEATURES if RECORD_TYPES[name] == "string"
)
MODEL_COLUMNS = tuple(name for name in RECORD_TYPES if name not in NON_MODEL_COLUMNS)

# Maps column names to payload field names, in serialization order.
PAYLOAD_FIELD_NAMES = {"request_id": "ID"} | {
    field_name.lower(): field_name for field_name in PAYLOAD_FEATURE_TYPES
}

TRAINING_TYPES = (
    {"row_id": "bigint", "record_id": "bigint"}
    | dict.fromkeys(FEATURES, "double")
    | {LABEL: "int"}
)
LINE_TYPES = {"file_id": "bigint", "line_no": "bigint", "line_text": "string"}
OUTCOME_TYPES = {
    "request_id": "string",
    "credit_score": "string",
    "reported_at": "timestamp_ntz",
}
MESSAGE_TYPES = {
    "partition_id": "bigint",
    "msg_offset": "bigint",
    "sent_at": "timestamp_ntz",
    "msg_key": "binary",
    "msg_value": "binary",
}

# Partition and offset identify a message. A request's messages are ordered by send time, then partition and offset.
OFFSET_COLUMNS = ("partition_id", "msg_offset")
SEND_ORDER_COLUMNS = ("sent_at", *OFFSET_COLUMNS)


def to_ddl(types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to data types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in types.items())

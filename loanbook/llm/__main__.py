from loanbook.llm import plans
from loanbook.llm.cli import main
from loanbook.plans.catalog import discover_plans

main(discover_plans(plans))

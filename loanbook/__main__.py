from loanbook.cli import main

main()

from candleworks.cli import main

main()
